"""The filter audit against filters that run one after another; all texts are made up."""

from __future__ import annotations

import itertools
import random
import re

from marquee.llm.filter_audit import filter_interactions, removal_intervals

DOCS = "doc_id long, text string, lang string, mask string, part string"  # columns that the audit uses as well
LABELS = "doc_id long, quality int, toxic int"


def failures(doc_id, text, rows):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": any(other == text and i < doc_id for i, other, _ in rows),
    }


def expected(rows, labels):
    orders = ["".join(p) for p in itertools.permutations("ABCDE")]
    result = {}
    for part in {lang for *_, lang in rows}:
        docs = [(labels.get(i, (0, 0)), failures(i, t, rows)) for i, t, lang in rows if lang == part]
        totals = dict.fromkeys("ABCDE", 0)
        for order in orders:
            left = docs
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if d[1][f]], [d for d in left if not d[1][f]]
                totals[f] += len(gone)
                fails = [d for d in docs if d[1][f]]
                alone = sum(sum(d[1].values()) == 1 for d in fails)
                lost = [sum(d[0][k] == 1 for d in gone) for k in (0, 1)]
                result[part, order, step] = [len(left), len(gone), len(fails) - len(gone), alone, *lost]
        for (p, order, step), row in result.items():
            if p == part:
                row.append(totals[order[step - 1]])
    return result


def found(df):
    return {tuple(r[:3]): list(r[3:]) for r in df.collect()}


def test_audit_equals_filters_run_in_every_order(spark):
    rng, rows = random.Random(5), []
    for i in rng.sample(range(1000), 150):
        pool = [f"w{j}{rng.choice(['', '', '$', 'é'])}" for j in range(rng.choice([60, 400]))]
        text = rng.choice([" ", "\n", "\x0b ", "  "]).join(rng.choices(pool, k=rng.choice([0, 3, 199, 200, 300])))
        rows.append((i, rng.choice([text, text.replace("w", "W"), "same", ""]), rng.choice(["en", "de", ""])))
    labels = {i: (rng.randint(0, 1), rng.randint(0, 1)) for i, *_ in rows[::2]}
    docs = spark.createDataFrame([(i, t or None, lang or None, "x", "y") for i, t, lang in rows], DOCS)
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] + [(None, 1, 1), (rows[1][0], None, None)], LABELS)
    assert found(filter_interactions(docs, marks)) == expected(rows, labels)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    """Of two rows repeated with one doc_id, one is the first of its text; a null id is the largest."""
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1)], LABELS)
    docs = spark.createDataFrame([(1, "a", "x", "", ""), (1, "a", "x", "", ""), (None, "a", "x", "", ""), (None, "b", "x", "", "")], DOCS)
    rows = found(filter_interactions(docs, labels))
    assert len(rows) == 600 and rows["x", "EABCD", 1] == [2, 2, 0, 0, 1, 1, 120]
    assert found(filter_interactions(docs.limit(0), labels)) == {}


def test_intervals_cover_every_order_once():
    for mask in range(1, 32):
        ranks = sorted(rank for _, low, high in removal_intervals(mask) for rank in range(low, high))
        assert ranks == list(range(120))
