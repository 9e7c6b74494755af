"""License notices in made-up texts, against a comparison of every block with every notice."""

import random
import re

from shopstream.llm.license_scan import BETWEEN, NOTICES, PHRASES, notice_blocks, scan_licenses

SCHEMA = "doc_id long, text string, label string, start string"


def split(text):
    return [w for w in re.split(BETWEEN, (text or "").lower()) if w]


def filler(rng, words):
    return " ".join(rng.choice(["the", "of", "software", "license", "any", "und", "größe", "to", "this"]) for _ in range(words))


def texts():
    rng = random.Random(13)
    notices = [text for pairs in NOTICES.values() for _, text in pairs]
    whole = [f"{filler(rng, rng.randint(0, 90))}\n{n}\n{filler(rng, rng.randint(0, 90))}" for n in notices]
    # One word less, every third word less, wrapped lines.
    worn = [" ".join(w for i, w in enumerate(n.split()) if i % k) for n in notices for k in (3, 12)] + [n.replace(" ", "\n  * ") for n in notices]
    plain = [None, "", " \n", "Under the MIT  license, under the mit-license!", "CC BY-NC 4.0", "under the\x00MIT license", "Apache License, version 2.0", filler(rng, 30_000)]
    return whole + worn + plain


def test_blocks_equal_comparison_of_all(spark):
    rows = list(enumerate(texts()))
    want = set()
    for i, text in rows:
        words = split(text)
        for start in range(0, max(len(words) - 33, 0) + 1, 32):
            block = set(words[start : start + 64])
            for pairs in NOTICES.values():
                for label, notice in pairs:
                    known = set(split(notice))
                    if len(known & block) >= 0.9 * len(known) - 1e-9:
                        want.add((i, start, label, round(len(known & block) / len(known), 9)))
    found = notice_blocks(spark.createDataFrame([(i, t, None, None) for i, t in rows], SCHEMA)).collect()
    got = [(r["doc_id"], r["start"], r["label"], round(r["containment"], 9)) for r in found]
    assert len(got) == len(set(got)) and set(got) == want and len({x[2] for x in want}) == sum(map(len, NOTICES.values()))


def test_phrases_and_odd_rows(spark):
    rows = [*enumerate(texts()), (None, "under the MIT license"), (3, "no licence at all"), (3, "no licence at all")]
    found = scan_licenses(spark.createDataFrame([(i, t, None, None) for i, t in rows], SCHEMA)).collect()
    assert len(found) == len(rows)
    want = []
    for i, text in rows:
        words = split(text)
        places = [(at, label) for p, label in PHRASES.items() for at in range(len(words)) if words[at : at + len(p.split())] == p.split()]
        want.append((i, len(words), len(places), min(places)[0] if places else None, max(places)[0] if places else None, sorted({x for _, x in places})))
    assert sorted(map(repr, want)) == sorted(repr((r[0], r[1], r[2], r[3], r[4], r[5])) for r in found)
    assert all((r["score"] > 0) == bool(r["phrase_labels"] or r["notice_labels"]) and 0 <= r["score"] <= 1 for r in found)


def test_notices_fit_into_a_block():
    assert all(len(split(text)) <= 33 for pairs in NOTICES.values() for _, text in pairs)


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).collect() == []
