"""The dataset manifest against a tree that is built in one piece."""

from __future__ import annotations

from hashlib import sha256

import pytest

from rillflow.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, received string, root string, _tree string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(leaves):
    """The top, and for each leaf the siblings on either side of its way up."""
    ways, level, spots = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for i, spot in enumerate(spots):
            first = spot - spot % 3
            ways[i].append((level[first:spot], level[spot + 1:first + 3]))
            spots[i] = spot // 3
        level = [digest(*level[i:i + 3]) for i in range(0, len(level), 3)]
    return level[0], ways


def expected(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted(by_source[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[:5]))) for s in sources}
    trees = {s: tree([leaf(r[:5]) for r in members[s]]) for s in sources}
    root, upper = tree([trees[s][0] for s in sources])
    found = []
    for s, above in zip(sources, upper):
        for row, way in zip(members[s], trees[s][1]):
            folded = leaf((*row[:4], row[5]))
            for before, after in way + above:
                folded = digest(*before, folded, *after)
            proof = digest(*(d for before, after in way + above for d in before + after))
            found.append((row[0], leaf(row[:5]), trees[s][0], root, proof, folded, folded == root))
    return sorted(found, key=repr)


def found(spark, rows, levels=8):
    table = spark.createDataFrame([(*r, "own", "own") for r in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, manifest.check_received(table, levels=levels).collect()), key=repr)


ODD = [(None, "a", "en", 1, "x", "x"), (None, "a", "en", 1, "y", "y"), (7, None, None, None, None, None), (8, None, "de", 0, "", None),
       (9, "", "de", 0, "", ""), (10, "é", "fr", 5, "é\n汉字", "é汉字"), (10, "é", "fr", 5, "é\n汉字", "é\n汉字"), (-3, "a", "en", 9, "_" * 9000, "_" * 9000)]


@pytest.mark.parametrize("levels", [2, 8])
def test_equals_a_tree_in_one_piece(spark, levels):
    rows = ODD + [(i, "hot" if i % 3 else f"s{i % 11}", "en", i, f"text\n{i}", f"text{'' if i % 2 else chr(10)}{i}") for i in range(100, 400)]
    assert found(spark, rows, levels) == expected(rows)


@pytest.mark.parametrize("rows", [[], ODD[:1], ODD[-1:] * 4])
def test_few_rows(spark, rows):
    assert found(spark, rows) == (expected(rows) if rows else [])
