"""Verify that the documentation covers every command and query, and that its examples run."""

import importlib
import inspect
import re
from pathlib import Path

from millrace.commands import COMMANDS
from millrace.sources.tables import read_table

ROOT = Path(__file__).resolve().parents[1]
README = (ROOT / "README.md").read_text(encoding="utf-8")


def test_readme_lists_every_command():
    assert all(
        f"| `{command.__name__.replace('_', '-')}` |" in README for command in COMMANDS
    )


def test_query_catalog_matches_docstrings():
    docstrings = {}
    for path in [
        *ROOT.glob("millrace/plans/*/queries.py"),
        ROOT / "millrace/streaming/queries.py",
    ]:
        module = importlib.import_module(
            ".".join(path.relative_to(ROOT).with_suffix("").parts)
        )
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                docstrings[name] = function.__doc__
    catalog = (ROOT / "docs" / "queries.md").read_text(encoding="utf-8")
    assert (
        dict(re.findall(r"^\| `(\w+)` \| (.*) \|$", catalog, re.MULTILINE))
        == docstrings
    )


def test_readme_examples_run(spark, small_tables, tmp_path):
    tables = {
        "history": "sales_raw",
        "new_lines": "sales_feed",
        "orders": "sales_wide",
        "replies": "forecast_replies",
    }
    namespace = {"spark": spark} | {
        name: read_table(spark, small_tables, table) for name, table in tables.items()
    }
    for example in re.findall(r"```python\n(.*?)```", README, re.DOTALL):
        exec(
            example.replace("path/to/tables", small_tables).replace(
                '"out/', f'"{tmp_path}/'
            ),
            namespace,
        )
    assert namespace["cleaned"].count() == namespace["new_lines"].count()
    assert namespace["checked"].first().errors
