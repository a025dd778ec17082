"""Tests for boilerplate line removal. All text, including names and addresses, is synthetic."""

from collections import Counter
from random import Random

import pytest

from chargemart.llm.line_templates import remove_template_lines
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    collect_records,
)


def test_removes_only_recurring_template_lines(spark, as_if_large):
    rng = Random(0)
    rows, expected = [], []
    for n in range(12):
        name = generate_text(rng, 1, "bb") + "xyz"[n % 3] * n
        lines = [
            ("All  rights reserved.\r", True),
            (f"Posted by {name} in the general forum", True),
            (
                f"{n}:{n * 7} mail from {name}@example.com, see https://example.com/{name}",
                True,
            ),
            (f"Posted by {generate_text(rng, 5)}", False),
            (f"Only five pages thank {name} for the help", n < 5),
            ("In four pages only", False),
            (f"{n} {n + 1} {n + 2}", False),
            ("", False),
            (generate_text(rng, 30), False),
        ]
        lines = [
            line
            for i, line in enumerate(lines)
            if not (i == 4 and n >= 5 or i == 5 and n >= 4)
        ]
        rows.append((n or None, "\n".join(line for line, _ in lines)))
        expected.append(
            (
                n or None,
                "\n".join(line for line, is_boilerplate in lines if not is_boilerplate),
            )
        )
    unchanged_rows = [
        *EDGE_CASE_ROWS,
        *[(20 + n, "one text\nin many copies") for n in range(9)],
    ]
    unchanged_rows.append(
        (30, "\n".join(f"entry {n} of one long log" for n in range(30_000)))
    )
    docs = create_documents_df(
        spark, [*rows, rows[1], *unchanged_rows, (40, "All rights reserved.")]
    )

    result = collect_records(remove_template_lines(docs))
    expected += [expected[1], *unchanged_rows, (40, "")]
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(expected)
    counts = {
        row["doc_id"]: (row["n_lines"], row["n_removed"], row["removed_lines"])
        for row in result
    }
    assert (counts[1], counts[901], counts[902]) == (
        (9, 4, [0, 1, 2, 4]),
        (0, 0, []),
        (1, 0, []),
    )


def test_optionally_preserves_first_document_and_allowlisted_lines(spark):
    docs = create_documents_df(
        spark, [(n, f"page {n} of many\nto be spared\n{'own ' * n}") for n in (3, 1, 2)]
    )
    allowlist_df = create_documents_df(
        spark, [(1, "first line\nto be spared"), (2, None)]
    )
    result = collect_records(
        remove_template_lines(
            docs, min_documents=3, keep_first=True, spared=allowlist_df
        )
    )
    assert {row["doc_id"]: row["n_removed"] for row in result} == {1: 0, 2: 1, 3: 1}


@pytest.mark.parametrize("ids", [(1, 1, 2), (None, None, None), (None, 2, 1)])
def test_keep_first_selects_one_text_with_duplicate_or_null_ids(spark, ids):
    rows = [
        (n, f"{word}\nthe same footer") for n, word in zip(ids, ["one", "two", "three"])
    ]
    docs = create_documents_df(spark, [*rows, *((None, text) for _, text in rows)])
    result = collect_records(
        remove_template_lines(docs, min_documents=3, keep_first=True)
    )
    assert list(
        Counter(row["text"] for row in result if row["n_removed"] == 0).values()
    ) == [2]


def test_empty_input_returns_empty_output(spark):
    assert remove_template_lines(create_documents_df(spark, [])).collect() == []
