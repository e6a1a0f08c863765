from importlib.resources import files

import pandas as pd
import pytest

from sparkcurves.llm import jobs
from tests.llm.texts import EDGE_CASE_TEXTS, replace_random_words, random_text
from tests.support.frames import assert_rows_equal, run_sql

STATEMENTS = {
    file.name.removesuffix(".sql"): file.read_text()
    for file in (files("sparkcurves.llm") / "sql").iterdir()
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory, sample_documents) -> str:
    """Write the sample documents plus edge cases with a null source, and return the directory."""
    long_text = "\n".join(random_text(seed % 900, 20) for seed in range(1000))
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 30, 1),
        *["menu \n\nmenu\n\tmenu\r"] * 3,
        "a b a b a",
    ]
    edge_cases = pd.DataFrame(
        {"doc_id": range(-len(texts), 0), "text": texts, "source": None}
    )
    directory = tmp_path_factory.mktemp("corpus")
    pd.concat([sample_documents, edge_cases]).to_parquet(
        directory / "documents.parquet", index=False
    )
    return str(directory)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference_sql(spark, corpus_dir, name):
    result = getattr(jobs, name)(spark, corpus_dir)
    assert_rows_equal(result, run_sql(STATEMENTS[name], corpus_dir), "doc_id")
