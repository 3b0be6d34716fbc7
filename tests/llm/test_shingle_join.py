"""Groups of overlapping documents against a comparison of all pairs; all texts are made up."""

import random
import re

import pytest

from marketlens.llm.shingle_join import similar_documents


def shingles(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


def plain_groups(docs, percent):
    sets = {d: shingles(t) for d, t in docs}
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return sorted((d, len(s), group[d]) for d, s in sets.items())


@pytest.fixture(scope="module")
def docs():
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("aéBcdß") for _ in range(5))
    text = lambda n: [word() for _ in range(n)]
    edited = lambda words, n: [word() if draw.random() < n / len(words) else w for w in words]
    found = ["", None, " \n", "a", "A", "a b", "a  B\t", "a b c", "a b c d", " ", "  x"]
    passage = text(40)
    for size in (9, 12, 14, 20, 33, 80, 150, 400, 2500):
        first = text(size)
        for n in (0, 0, 1, 1, 2, 3, size / 40, size / 30, size / 25, size / 10):
            found.append(" ".join(edited(first, n)))
            found.append(" ".join(first[int(n) :]))
    chain = text(200)
    found += [" ".join(chain[4 * k :] + text(4 * k)) for k in range(8)]  # only neighbours are similar
    found += [" ".join(passage + text(draw.randrange(1, 30))) for _ in range(60)]
    family = text(60)
    found += [" ".join(edited(family, draw.choice([1, 1, 4]))) for _ in range(150)]
    draw.shuffle(found)
    return [(k + 3, t) for k, t in enumerate(found)]


@pytest.mark.parametrize(("percent", "shard"), [(90, 1 << 22), (90, 900), (80, 1 << 22)])
def test_groups_equal_comparing_all_pairs(spark, docs, percent, shard):
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, component_id string").repartition(5)
    found = similar_documents(table, 3, percent, shard)
    assert sorted(map(tuple, found.collect())) == plain_groups(docs, percent)


def test_empty_table_and_repeated_rows(spark):
    table = spark.createDataFrame([(5, "a b c"), (5, "a b c"), (None, "a b c"), (9, "A b c ")], "doc_id long, text string")
    assert similar_documents(table.limit(0)).count() == 0
    assert sorted(map(tuple, similar_documents(table).collect())) == [(5, 1, 5), (5, 1, 5), (9, 1, 5)]


def test_long_words_of_two_letters_differ(spark):
    one, other = "a", "b"
    for _ in range(11):
        one, other = one + other, other + one
    rows = [(1, one), (2, other), (3, f"p q {one} p q {other}"), (4, f"P Q {one.upper()} p q {other}")]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == plain_groups(rows, 90) == [(1, 1, 1), (2, 1, 2), (3, 4, 3), (4, 4, 3)]
