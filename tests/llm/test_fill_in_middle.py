"""Fill-in-middle texts against the plain way on whole strings."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from sievekit.llm.fill_in_middle import FramedText, Marks, Plan, digest_outputs, fill_in_middle, rearrange, restore, store_frames

SCHEMA = "doc_id long, text string, form string, frames int"


def plainly(doc_id, text, plan):
    """Lines, form, prefix, middle and output of a whole string."""
    digest = hashlib.sha256(f"{plan.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= plan.rate:
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < plan.suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def texts():
    """Made up for the test: line ends of all kinds, halves of marks, wide characters, whole marks."""
    draw = random.Random(8)
    return ["", "\n", "\n\n", "a", "a\n", "<P>", "x<S", "a<M\n>", *("".join(draw.choices(["\n", "\r\n", "<", "P>", "S", "é", "😀", "word "], k=draw.randint(1, 80))) for _ in range(400))]


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_frames_of_any_size_give_the_same_outputs(texts, size):
    plan = Plan(rate=90, seed=3)
    for k, text in enumerate(texts):
        framed = FramedText.of([text], size)
        n, form, prefix, middle, output = plainly(k, text, plan)
        got = rearrange(framed, k, plan)
        parts = list(got[3])
        assert (framed.n_lines(), *got[:3], "".join(parts)) == (n, form, prefix, middle, output)
        assert "".join(restore(FramedText.of(parts, size), form, plan.marks)) == text


def test_only_frames_with_a_cut_are_opened_to_find_it(monkeypatch):
    framed, opened = FramedText.of(["line\n" * 10_000], 500), []
    read = FramedText._frame
    monkeypatch.setattr(FramedText, "_frame", lambda self, k: opened.append(k) or read(self, k))
    assert framed.after_line(7_777) == 7_777 * 5 and len(opened) == 1


def test_table_with_odd_rows(spark, texts):
    rows = [(k % 300, t, "clash", 1) for k, t in enumerate(texts)] + [(None, "no\nkey", None, None), (5, None, "", 2), (9, "long line " * 50_000 + "\nend", "", 3)]
    got = digest_outputs(fill_in_middle(store_frames(spark.createDataFrame(rows, SCHEMA)))).collect()
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    want = [(d, *(w := plainly(d, t or "", Plan()))[:4], sha(w[4]), sha(t or "")) for d, t, *_ in rows]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_empty_table(spark):
    assert digest_outputs(fill_in_middle(store_frames(spark.createDataFrame([], SCHEMA)))).collect() == []


@pytest.mark.parametrize("marks", [("", "<S>", "<M>"), ("<a<", "<S>", "<M>"), ("<P>", "<P>", "<M>"), ("ab", "xabx", "<M>")])
def test_marks_that_could_not_be_found_again_are_refused(marks):
    with pytest.raises(ValueError):
        Marks(*marks)
