"""Repeated passages against marking every 100-byte string that was seen before."""

from __future__ import annotations

from panelforge.llm.repeats import remove_repeats


def brute_left(rows: list[tuple[int, str | None]], window: int = 100) -> dict[int, tuple[int, int, bytes]]:
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - window + 1):
            part = data[k : k + window]
            if part in seen:
                gone[k : k + window] = b"\1" * window
            seen.add(part)
        runs = sum(1 for k in range(len(data)) if gone[k] and (k == 0 or not gone[k - 1]))
        out[i] = (sum(gone), runs, bytes(x for x, g in zip(data, gone) if not g))
    return out


def test_matches_every_window(spark, documents):
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    # Made-up repeats inside one text, at every short period, and a passage shared by many.
    rows += [(10_000 + k, "x" * k + "".join(chr(97 + (j * j) % k) for j in range(k)) * (400 // k)) for k in range(1, 60)]
    shared = " ".join(f"shared{k}" for k in range(30))
    rows += [(20_000 + k, f"start {k} " + shared[k:] + f" end {k}") for k in range(40)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(7)
    got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(df).collect()}
    assert got == brute_left(rows)


def test_many_texts_without_an_id(spark):
    # Made-up texts of random letters; every other one ends in the same passage.
    shared = "".join(f"shared{k:04}" for k in range(12))
    rows = spark.range(6000).selectExpr("cast(null as bigint) doc_id", "id n", f"sha2(string(id), 512) || if(id % 2 = 0, '{shared}', '') text")
    got = {r.n: r.n_removed for r in remove_repeats(rows).collect()}
    assert len(got) == 6000 and not any(got[n] for n in range(1, 6000, 2))
    assert sorted(got[n] >= len(shared) for n in range(0, 6000, 2)) == [False] + [True] * 2999
    assert max(got.values()) < len(shared) + 10


def test_odd_rows(odd_documents):
    got = remove_repeats(odd_documents).collect()
    assert len(got) == 13
    by = {(r.doc_id, r.size): r for r in got}
    assert by[2, 2].kept == b"" and by[3, 3].n_removed == 0 and by[None, 6].n_spans == 0
    assert by[7, 9].n_removed == 0 and by[8, 10].n_spans == 1 and by[8, 10].kept == b" tail"
    assert by[9, 11].n_removed > 0 and by[9, 12].kept == b"same id, other text"


def test_empty_table(documents):
    assert remove_repeats(documents.limit(0)).count() == 0
