"""Check that the README is in sync with the code."""

import re
from pathlib import Path

import pytest

from billwarden.cli import find_queries


@pytest.fixture
def readme():
    return (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_readme_example_prints_alert(spark, readme, capsys):
    [example] = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(example, {})
    assert "Validation for ACME failed on" in capsys.readouterr().out


def test_readme_lists_every_query(readme):
    assert [name for name in find_queries() if f"| `{name}` |" not in readme] == []
