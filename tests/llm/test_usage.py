"""Test the command-line interface and the README example."""

import re
from pathlib import Path

import pytest

from sparkcurves.llm.__main__ import main
from sparkcurves.llm.shards import ShardLayout
from sparkcurves.sources.publishing import read_published

README = Path(__file__).parents[2] / "README.md"


def test_cli_runs_job_by_name_and_publishes_result(spark, sample_dir, tmp_path):
    main(["training_shards", sample_dir, "--output", str(tmp_path)])
    [shard] = read_published(spark, str(tmp_path / "result")).collect()
    assert shard.n_tokens == ShardLayout.read(str(tmp_path / "files")).n_tokens


def test_cli_exits_with_clear_error_when_tokenizer_is_missing(
    spark, sample_dir, tmp_path
):
    with pytest.raises(SystemExit, match="cannot read .*byte_bpe_50k.json"):
        main(
            [
                "token_counts",
                sample_dir,
                "--output",
                str(tmp_path),
                "--tokenizers",
                str(tmp_path),
            ]
        )


def test_readme_example_runs(spark, sample_dir, tmp_path):
    *_, example = re.findall(r"```python\n(.*?)```", README.read_text(), re.DOTALL)
    namespace = {"spark": spark, "data_dir": sample_dir, "output_dir": str(tmp_path)}
    exec(example, namespace)
    assert (namespace["slot"], namespace["sequences"].shape[1]) == (10, 2048)
