"""Tests for removing boilerplate lines that appear on many sites."""

from collections import Counter, defaultdict

import pytest

from ratemill.llm.line_dedup import (
    BoilerplateConfig,
    drop_boilerplate,
    strip_boilerplate,
)
from tests.llm.corpus import count_values, make_documents_df, with_edge_case_rows


def reference_line_dedup(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            if site and line.strip():
                sites_by_line[line.strip()].add(site)
    for doc_id, text, _ in rows:
        lines = [] if text is None else text.split("\n")
        kept_lines = [
            line for line in lines if len(sites_by_line[line.strip()]) < min_sites
        ]
        yield doc_id, None if text is None else "\n".join(kept_lines), len(lines), len(
            lines
        ) - len(kept_lines)


@pytest.mark.parametrize(
    "spread",
    [BoilerplateConfig(3), BoilerplateConfig(150, precision=7)],
    ids=["small", "coarse sketches"],
)
def test_min_sites_threshold_is_exact(spark, spread):
    rows = [
        (
            n,
            "\n".join(f"on {num_sites} sites" for num_sites in range(n + 1, 301)),
            f"site{n}",
        )
        for n in range(300)
    ]
    rows += [
        (1000 + n, "one site's footer\n\n  on 300 sites\r\n", "hot") for n in range(200)
    ]
    rows += [
        (2000, "on 300 sites\nown line\n" * 30_000, None),
        (2001, "on 300 sites", "other"),
    ]
    rows = with_edge_case_rows(rows)
    actual = count_values(
        strip_boilerplate(make_documents_df(spark, rows), spread),
        "doc_id",
        "text",
        "n_lines",
        "n_removed_lines",
    )
    assert actual == Counter(reference_line_dedup(rows, spread.min_sites))


def test_keep_first_retains_one_copy_of_syndicated_text(spark):
    rows = [(n, "wire story\nsecond line", f"site{n}") for n in (5, 3, 4, None)]
    docs = make_documents_df(
        spark,
        [
            *rows,
            (6, "wire story\nown comment", "blog"),
            (7, None, "blog"),
            (8, "", "blog"),
        ],
    )
    deduped_df = drop_boilerplate(docs, BoilerplateConfig(3, keep_first=True))
    assert deduped_df.columns == docs.columns
    expected = {3: "wire story\nsecond line", 6: "own comment", 7: None, 8: ""}
    assert dict(deduped_df.select("doc_id", "text").collect()) == expected
