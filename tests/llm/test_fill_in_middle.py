"""Fill-in-the-middle texts against a plain version that works on Python strings."""

import hashlib
import re

import pytest

from casametrics.llm import fill_in_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")

#: Empty, blank and long texts, white space of many kinds, markers, parts of markers and long characters.
TEXTS = [None, "", " ", "one", " one two ", "a <P> b", "<M>", "<P", "x <P y S> z< P> <", "漢字 é ß x 🙂🙂 end\n", "w " * 40_000, "\t\n", "a\x1cb\x85c d"]


def _plain_version(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    units = UNIT.findall(text)
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    spm = h[3] % 100 < 80
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), output


def test_outputs_match_the_plain_version_and_restore(spark):
    rows = [(k, TEXTS[k % len(TEXTS)], "o", "f") for k in range(40 * len(TEXTS))] + [(None, "no id here", "o", "f"), (3, "one", "o", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, form string").repartition(3)
    found = fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(docs)).collect()
    assert len(found) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for row in found:
        assert tuple(row[1:6]) == _plain_version(row.doc_id, texts[row.doc_id])
        assert row.text == (texts[row.doc_id] or "")
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_all_or_no_texts_can_change(spark):
    docs = spark.createDataFrame([(k, f"a b {k}") for k in range(50)], "doc_id long, text string")
    assert {r.form for r in fill_in_middle.fill_in_middle(docs, rate=0).collect()} == {"plain"}
    changed = fill_in_middle.fill_in_middle(docs, rate=100, suffix_first_rate=0, markers=("[pre]", "[suf]", "[mid]"))
    assert {r.form for r in changed.collect()} == {"psm"}
    assert {r.text for r in fill_in_middle.restore_texts(changed, ("[pre]", "[suf]", "[mid]")).collect()} == {f"a b {k}" for k in range(50)}


@pytest.mark.parametrize("markers", [("<P>", "<P>", "<M>"), ("ab", "bc", "x"), ("aba", "c", "d"), ("abc", "b", "d"), ("", "a", "b")])
def test_markers_that_overlap_are_refused(markers):
    with pytest.raises(ValueError):
        fill_in_middle._check(markers)
