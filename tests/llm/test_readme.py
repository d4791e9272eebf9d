"""Test that the example in the package README runs as written."""

import re
from importlib.resources import files

from plantlake import llm
from plantlake.llm.token_files import read_token_files
from tests.support import get_input_dir


def test_readme_example_writes_tokens_for_most_documents(spark, tmp_path):
    (example,) = re.findall(
        r"```python\n(.*?)```", (files(llm) / "README.md").read_text("utf-8"), re.DOTALL
    )
    exec(
        example.replace("/data/corpus", get_input_dir("sf0.001")).replace(
            "/lake/corpus", str(tmp_path)
        ),
        {},
    )
    assert 120 < read_token_files(spark, f"{tmp_path}/tokens").count() < 200
