"""Near-duplicate documents and lines against plain comparisons of all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from motorlot.llm.graph import components
from motorlot.llm.jaccard import similar_classes
from motorlot.llm.line_dedup import drop_repeated_lines, repeated_lines
from motorlot.llm.links import linked_classes
from tests.llm.rows import documents, odd_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _classes(sets: dict) -> dict:
    """The smallest key that links of similarity 0.8 reach."""
    root = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                shared = len(x & y)
                if a < b and shared and 100 * shared >= 80 * (len(x) + len(y) - shared) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def _word_set(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def test_documents_match_all_pairs(spark):
    docs = documents(spark, odd_texts())
    sets = {r.doc_id: _word_set(r.text) for r in docs.collect()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_classes(docs).collect()}
    roots = _classes(sets)
    assert found == {k: (len(s), roots[k]) for k, s in sets.items()}
    assert found[7][1] == found[8][1] == found[11][1]


def test_empty_table_and_repeated_rows(spark):
    docs = documents(spark, ["one two three four five six", "one two three four five six"])
    assert similar_classes(docs.limit(0)).count() == 0
    assert {r.component_id for r in similar_classes(docs.unionByName(docs)).collect()} == {0}
    assert drop_repeated_lines(docs.limit(0)).columns == docs.columns


def test_lines_match_all_pairs(spark):
    docs = documents(spark, odd_texts())
    lines = {(r.doc_id, k): line for r in docs.collect() for k, line in enumerate((r.text or "").split("\n")) if WORD.search(line)}
    roots = _classes({at: {line[k : k + 5] for k in range(max(len(line) - 4, 1))} for at, line in lines.items() if at[0] != 14})
    want = {at for at, root in roots.items() if at != root}
    got = {(r.doc_id, k) for r in repeated_lines(docs.where("doc_id != 14")).collect() for k in r.repeated}
    assert got == want
    kept = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert kept[16] == "same line\n" and kept[0] is None and kept[2] == " \n\t " and 6 not in kept


def test_short_lines_that_differ_in_one_letter_are_repeats(spark):
    line = "The dealer keeps winter tyres in a shed behind the yard."
    docs = documents(spark, [line, line.replace("tyres", "tires"), "Another line about something else entirely, and no copy."])
    assert [(r.doc_id, r.repeated) for r in repeated_lines(docs).collect()] == [(1, [0])]


def test_line_dedup_holds_only_its_result(spark):
    """Tables of all lines are gone before the texts are read and shuffled again."""
    found = repeated_lines(documents(spark, ["one line\nanother one", "another one\none line", "a third line"]))
    assert {re.search(r"motorlot-work/(\w+)-", path)[1] for path in found.inputFiles()} == {"repeated"}
    assert [(r.doc_id, sorted(r.repeated)) for r in found.collect()] == [(1, [0, 1])]


@pytest.mark.parametrize("per_task", [1_000_000, 40])
def test_components_of_chains_and_stars(spark, per_task):
    rng = np.random.default_rng(3)
    edges = [(k, k + 1) for k in range(0, 60)] + [(100, k) for k in range(101, 160)] + [(200, 200)]
    edges = [tuple(int(x) for x in rng.permutation(e)) for e in edges]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long"), per_task).collect()}
    assert found == {k: 0 for k in range(1, 61)} | {k: 100 for k in range(101, 160)}
    assert components(spark.createDataFrame([], "a long, b long")).select(F.max("node")).first()[0] is None


def test_members_meet_in_the_first_group_they_share(spark):
    """Twenty members share twelve groups; a pair that the first one rules out isn't tried again in the others."""
    rows = [(key, member, key, key > 0) for key in range(12) for member in range(20)]
    groups = spark.createDataFrame(rows, "key long, member long, place int, open boolean")
    tried = []

    def linked(pairs):
        tried.append({(r.a, r.b) for r in pairs.collect()})
        return pairs.where("a = 0 and b = 1")

    found = linked_classes(groups, lambda x, y: F.col(f"{x}.open") & F.col(f"{y}.open"), linked)
    assert [(r.node, r.component) for r in found.collect()] == [(1, 0)]
    assert tried == [{(0, k) for k in range(1, 20)}, set()]
