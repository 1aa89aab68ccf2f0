"""Winnowed lines against a plain search of all runs, on made-up texts."""

import random

import pytest

from shift_audit.llm.line_dedup import drop_repeated_lines


def seen_before(texts, least_chars, size):
    """Lines in a run of ``size`` lines, or long ones, that occurred at an earlier place."""
    seen, cut = set(), {i: set() for i in texts}
    for i, text in sorted(texts.items()):
        lines = [line.strip(" ") for line in text.split("\n") if line.strip(" ")]
        for k in range(len(lines)):
            for n in {1, size}:
                run = tuple(lines[k : k + n])
                if len(run) < n or (n == 1 and len(run[0]) < least_chars):
                    continue
                if run in seen:
                    cut[i].update(range(k, k + n))
                seen.add(run)
    return cut


@pytest.mark.parametrize(("least_chars", "window"), [(12, 2), (0, 2), (12, 4)])
def test_repeated_runs_equal_a_search_of_all_runs(spark, least_chars, window):
    rng = random.Random(window)
    lines = [f"l{k}" for k in range(25)] + [f"a longer line, number {k}" for k in range(60)] + ["", "}"]
    texts = {i: "\n".join(rng.choices(lines, k=rng.randint(0, 9))) for i in range(60)}
    for i in range(60, 90):  # runs of short lines, copied into other company
        run = [f"s{i % 10}-{k}" for k in range(5)]
        texts[i] = "\n".join([f"n{i}", *run, f"m{i}"])
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: r for r in drop_repeated_lines(rows, least_chars, window).collect()}
    for i, cut in seen_before(texts, least_chars, window).items():
        whole = [line for line in texts[i].split("\n") if line]
        left = [line for k, line in enumerate(whole) if k not in cut]
        found = [line for line in got[i]["text"].split("\n") if line]
        if window == 2:
            assert found == left and got[i]["removed_lines"] == len(cut)
        else:  # shorter runs may go as well
            assert len(found) <= len(left) and set(found) <= set(left)
