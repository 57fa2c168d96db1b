"""Check that the documented query list stays in sync with the code."""

import inspect
import re
from pathlib import Path

from starmill.query_index import discover_queries


def test_every_query_is_listed_with_its_summary():
    markdown = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    documented = dict(
        re.findall(r"^\| \[?`(\w+)`[^|]* \| (.*) \|$", markdown, re.MULTILINE)
    )
    assert documented == {
        name: inspect.getdoc(query).splitlines()[0].replace("``", "`")
        for name, query in discover_queries().items()
    }
