import random
from collections import defaultdict

import pytest

from skyledger.llm.lines import remove_boilerplate
from tests.llm.corpus import documents, make_edge_case_records, with_conflicting_columns
from tests.support import assert_same_rows, executed_plan, rows


def brute_force(records, min_sites, keep_first):
    sites_by_line = defaultdict(set)
    doc_ids_by_line = defaultdict(set)
    for doc_id, text, source in records:
        for line in {line.strip(" \t\v\f\r") for line in (text or "").split("\n")} - {
            ""
        }:
            sites_by_line[line].add(source)
            doc_ids_by_line[line].add(doc_id)

    def should_keep(line, doc_id):
        line = line.strip(" \t\v\f\r")
        return (
            len(sites_by_line[line]) < min_sites
            or keep_first
            and doc_id == min(doc_ids_by_line[line] - {None}, default=None)
        )

    for doc_id, text, _ in records:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(line, doc_id)]
        yield doc_id, text and "\n".join(retained_lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("keep_first", [False, True])
def test_removes_lines_found_on_at_least_min_sites(spark, either_size, keep_first):
    rng = random.Random(1)
    line_pool = [
        "",
        " ",
        "row",
        "no id",
        " banner\r",
        "banner",
        *(f"line {i}" for i in range(90)),
    ]
    sources = ["a", "a", "b", "c", "", None]
    records = make_edge_case_records() + [
        (
            100 + i // 2,
            "\n".join(rng.choices(line_pool, k=rng.randrange(6))),
            rng.choice(sources),
        )
        for i in range(120)
    ]
    cleaned_df = remove_boilerplate(
        with_conflicting_columns(documents(spark, records)), 3, keep_first
    )
    assert_same_rows(
        rows(cleaned_df, "doc_id", "text", "n_lines_removed"),
        list(brute_force(records, 3, keep_first)),
    )
    assert set(rows(cleaned_df, "line", "position", "content")) == {("theirs",) * 3}


def test_uses_exact_site_counts_near_threshold(spark):
    site_counts = [*range(190, 211), 5, 590]
    records = [
        (
            site,
            "\n".join(f"on {n} sites" for n in site_counts if site < n),
            f"site {site}",
        )
        for site in range(600)
    ]
    cleaned_df = remove_boilerplate(
        documents(spark, records), min_sites=200, sketch_bits=7
    )
    assert_same_rows(
        rows(cleaned_df, "doc_id", "text", "n_lines_removed"),
        list(brute_force(records, 200, False)),
    )


def test_keeps_line_repeated_within_one_site_and_uses_no_python_udfs(spark):
    cleaned_df = remove_boilerplate(
        documents(spark, [(doc_id, "welcome") for doc_id in range(50)]), min_sites=2
    )
    assert set(rows(cleaned_df, "text")) == {("welcome",)}
    assert "Python" not in executed_plan(cleaned_df)


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_boilerplate(documents(spark, []))) == []
