import re
from pathlib import Path

README = Path(__file__).parents[1] / "README.md"


def test_readme_example_runs(spark, data_dir, tmp_path, capsys):
    example, *_ = re.findall(r"```python\n(.*?)```", README.read_text(), re.DOTALL)
    exec(example, {"spark": spark, "data_dir": data_dir, "output_dir": str(tmp_path)})
    assert capsys.readouterr().out.count("fitted|") == 3
