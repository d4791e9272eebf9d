"""Check that the Python examples in the README run as written."""

import re
from pathlib import Path

from tests.support import get_input_dir

README = Path(__file__).resolve().parents[1] / "README.md"


def test_readme_examples_run_in_order(database):
    examples = "\n".join(
        re.findall(
            r"```python\n(.*?)```", README.read_text(encoding="utf-8"), re.DOTALL
        )
    )
    exec(
        examples.replace("/data/sensors", get_input_dir("sf0.001")).replace(
            "/lake/sensors", database.location
        ),
        {},
    )
    assert {"silver", "model_runs", "windows"} <= set(database.table_names())
