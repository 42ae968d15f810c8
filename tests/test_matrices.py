"""Matrix jobs checked against DuckDB and against dense NumPy blocks."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from tessera.plans import matrices as m

from conftest import assert_same_rows

SQL_CHECKED = ["matrix_add", "matrix_multiply", "matrix_add_blocks", "matrix_entry_rejects", "matrix_block_density",
               "matrix_row_sums", "matrix_duplicate_coordinates"]


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_against_sql(spark, sf001, duck, name):
    assert_same_rows(getattr(m, name)(spark, sf001), duck, getattr(m, name.upper() + "_SQL"))


def dense_blocks(tables_dir):
    df = pd.read_parquet(f"{tables_dir}/matrix_entries.parquet")
    df = df[(df.i >= 0) & (df.j >= 0) & df.v.notna()]
    cells = defaultdict(int)
    for side, i, j, v in zip(df.matrix, df.i, df.j, df.v):
        cells[(side, int(i), int(j))] += int(round(v * 1000))
    blocks = defaultdict(lambda: np.zeros(10000))
    for (side, i, j), t in cells.items():
        blocks[(side, i // 100, j // 100)][(i % 100) * 100 + j % 100] = t / 1000.0
    return blocks


@pytest.fixture(scope="module")
def blocks(data_root):
    return dense_blocks(f"{data_root}/sf0.01")


def test_matrix_to_blocks(spark, sf001, blocks):
    got = {(r["matrix"], r["block_i"], r["block_j"]): np.array(r["data"])
           for r in m.matrix_to_blocks(spark, sf001).collect()}
    assert set(got) == set(blocks)
    assert all(np.allclose(got[k], blocks[k], atol=1e-9) for k in blocks)


def _block_sums(blocks, both_only):
    keys = {(bi, bj) for _, bi, bj in blocks}
    out = {}
    for bi, bj in keys:
        a, b = blocks.get(("M", bi, bj)), blocks.get(("N", bi, bj))
        if both_only and (a is None or b is None):
            continue
        out[(bi, bj)] = np.round((a if a is not None else 0) + (b if b is not None else 0), 3)
    return out


def test_block_add_and_law(spark, sf001, duck, blocks):
    got = {(r["block_i"], r["block_j"]): np.array(r["data"]) for r in m.block_add(spark, sf001).collect()}
    want = _block_sums(dict(blocks), both_only=False)
    assert set(got) == set(want)
    assert all(np.allclose(got[k], want[k], atol=1e-9) for k in want)
    # Expanding the non-zero cells gives the entry-wise sum minus its zeros.
    cells = {(bi * 100 + p // 100, bj * 100 + p % 100): round(float(x), 3)
             for (bi, bj), d in got.items() for p in np.nonzero(d)[0] for x in [d[p]]}
    summed = {(i, j): round(v, 3) for i, j, v in duck.execute(m.MATRIX_ADD_SQL).fetchall() if v != 0}
    assert cells == summed


def _render(bi, bj, data, style):
    lines = [f"(({bi},{bj})," if style == "tuple" else f"{bi}\t{bj}\t"]
    for r in range(100):
        lines.append("".join("\t%.3f" % (0.0 if x == 0 else x) for x in data[r * 100:(r + 1) * 100]))
    lines.append(")" if style == "tuple" else "")
    return "\n".join(lines)


@pytest.mark.parametrize("style", ["tuple", "tab"])
def test_block_text(spark, sf001, blocks, style):
    job = m.block_text_tuple_style if style == "tuple" else m.block_text_tab_style
    got = {(r["block_i"], r["block_j"]): r["text"] for r in job(spark, sf001).collect()}
    want = _block_sums(dict(blocks), both_only=(style == "tuple"))
    assert set(got) == set(want)
    for (bi, bj), d in want.items():
        assert got[(bi, bj)] == _render(bi, bj, d, style)


def test_block_command_over_text(spark, tmp_path):
    # Two made-up 3-entry matrices in i,j,v text; block (0,0) is on both sides.
    (tmp_path / "m.txt").write_text("0,0,1.5\n0,1,2\n250,3,1\n")
    (tmp_path / "n.txt").write_text("0,0,-1.5\n99,99,0.001\n400,400,7\n")
    out = str(tmp_path / "out")
    total = m.matrix_add_blocks_job(spark, str(tmp_path / "m.txt"), str(tmp_path / "n.txt"), out)
    assert sorted(map(tuple, total.collect())) == [(0, 0, 0.0), (0, 1, 2.0), (99, 99, 0.001)]
    text = spark.read.option("lineSep", "\n").text(out).collect()
    assert text[0]["value"] == "((0,0),"
    assert text[1]["value"].startswith("\t0.000\t2.000\t0.000")
    assert text[-1]["value"] == ")"
