import numpy as np
import pandas as pd
import pytest

from cityflow.operators import raster as rs
from cityflow.plans import raster_jobs


def _cells(spark, grids):
    rows = [(i, r, c, int(v)) for i, g in enumerate(grids, 1) for (r, c), v in np.ndenumerate(g)]
    return spark.createDataFrame(rows, "image_id long, r int, c int, v int")


def _grid(df, col, shape, image=1):
    out = np.full(shape, np.nan)
    for row in df.where(f"image_id = {image}").collect():
        out[row["r"], row["c"]] = row[col]
    return out


def _correlate(img, kernel):
    k = kernel.shape[0] // 2
    p = np.pad(img.astype(float), k, mode="reflect")
    out = np.zeros(img.shape)
    for dr in range(-k, k + 1):
        for dc in range(-k, k + 1):
            out += kernel[dr + k, dc + k] * p[k + dr:k + dr + img.shape[0], k + dc:k + dc + img.shape[1]]
    return out


def test_neighbour_counts_known_answer(spark):
    g = np.zeros((3, 5), dtype=int)
    for r, c in [(0, 1), (0, 3), (1, 3), (1, 4)]:
        g[r, c] = 200
    got = _grid(rs.neighbour_counts(_cells(spark, [g])), "n", g.shape)
    want = np.array([[1, np.nan, 3, np.nan, 3], [1, 1, 3, np.nan, np.nan], [0, 0, 1, 2, 2]])
    assert np.array_equal(np.nan_to_num(got, nan=-1), np.nan_to_num(want, nan=-1))


@pytest.fixture(scope="module")
def image():
    rng = np.random.default_rng(5)  # made-up test raster
    return rng.integers(0, 256, size=(9, 7))


def test_sobel_and_laplacian_match_numpy(spark, image):
    cells = _cells(spark, [image])
    sx = np.array([[-1, 0, 1], [-2, 0, 2], [-1, 0, 1]])
    g = rs.sobel(cells)
    assert np.allclose(_grid(g, "gx", image.shape), _correlate(image, sx))
    assert np.allclose(_grid(g, "gy", image.shape), _correlate(image, sx.T))
    lap = np.array([[0, -1, 0], [-1, 4, -1], [0, -1, 0]])
    assert np.allclose(_grid(rs.laplacian_edges(cells), "lap", image.shape), _correlate(image, lap))


def test_blur_matches_numpy_even_for_wide_kernels(spark, image):
    cells = _cells(spark, [image])
    sigmas = [1.0, 5.0]
    got = rs.gaussian_levels(cells, sigmas)
    for level, sigma in enumerate(sigmas):
        taps = rs.gaussian_taps(sigma)
        w = np.array([t for _, t in taps])
        k = np.outer(w, w)
        want = _correlate(image, k)
        have = _grid(got.where(f"level = {level}"), "blurred", image.shape)
        assert np.allclose(have, want)


def test_derivative_of_gaussian_matches_numpy(spark, image):
    cells = _cells(spark, [image])
    kx, ky = rs.derivative_of_gaussian(1.0)
    kxa = np.zeros((7, 7))
    for dr, dc, w in kx:
        kxa[dr + 3, dc + 3] = w
    got = _grid(rs.gaussian_derivative_edges(cells), "gx", image.shape)
    assert np.allclose(got, _correlate(image, kxa))


def _sobel(img):
    kernel = np.array([[-1, 0, 1], [-2, 0, 2], [-1, 0, 1]])
    return _correlate(img, kernel), _correlate(img, kernel.T)


def _around(img, r, c, radius):
    """Cells of the window that lie inside the raster, with their offsets."""
    return [(img[y, x], y - r, x - c) for y in range(max(0, r - radius), min(img.shape[0], r + radius + 1))
            for x in range(max(0, c - radius), min(img.shape[1], c + radius + 1))]


def test_filters_reach_over_tile_borders(spark):
    img = np.random.default_rng(8).integers(0, 256, size=(65, 34))  # made-up test raster
    cells = _cells(spark, [img, img[:1, :40], img[:33, :2]])
    kx, _ = rs.derivative_of_gaussian(1.0)
    kernel = np.zeros((7, 7))
    for dr, dc, w in kx:
        kernel[dr + 3, dc + 3] = w
    got = rs.gaussian_derivative_edges(cells).persist()
    assert np.allclose(_grid(got, "gx", img.shape), _correlate(img, kernel))
    assert np.allclose(_grid(got, "gx", (1, 34), 2), _correlate(img[:1], kernel))
    assert np.allclose(_grid(got, "gx", (33, 2), 3), _correlate(img[:33, :2], kernel))
    assert rs.sobel(cells.limit(0)).count() == 0


def test_corner_scores_match_numpy(spark, image):
    gx, gy = _sobel(image)
    got = _grid(rs.corner_scores(_cells(spark, [image])), "score", image.shape)
    for r, c in np.ndindex(image.shape):
        tensor = sum(np.exp(-(a * a + b * b) / 4.5) * np.outer(g, g) for g, a, b in _around(np.dstack([gx, gy]), r, c, 2))
        assert np.isclose(got[r, c], np.linalg.eigvalsh(tensor)[0], atol=1e-6)


def test_dominant_orientation_matches_numpy(spark, image):
    gx, gy = _sobel(image)
    points = [(1, 0, 0), (1, 4, 3), (1, 8, 6)]
    got = rs.dominant_orientation(_cells(spark, [image]), spark.createDataFrame(points, "image_id long, r int, c int")).collect()
    assert {(p.image_id, p.r, p.c) for p in got} == set(points)
    for p in got:
        bins = np.zeros(36)
        for (x, y), a, b in _around(np.dstack([gx, gy]), p.r, p.c, 3):
            bins[int(np.degrees(np.arctan2(y, x)) % 360 // 10) % 36] += np.hypot(x, y) * np.exp(-(a * a + b * b) / 4.5)
        assert p.bin == bins.argmax() and np.isclose(p.weight, bins.max())


@pytest.mark.parametrize("job", [raster_jobs.local_maxima, raster_jobs.mask_opening, raster_jobs.dominant_orientation,
                                 raster_jobs.histogram_mask, raster_jobs.neighbour_counts, raster_jobs.gaussian_scale_space,
                                 raster_jobs.scale_space_extrema, raster_jobs.oriented_keypoints, raster_jobs.connected_regions])
def test_cells_are_never_broadcast(spark, small_dir, job, capsys):
    job(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert "Exchange hashpartitioning" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("op", ["erosion", "dilation", "opening", "closing"])
def test_morphology_matches_numpy(spark, image, op):
    def step(marks, whole):
        padded = np.pad(marks, 1, constant_values=whole)
        near = np.stack([padded[a:a + marks.shape[0], b:b + marks.shape[1]] for a in range(3) for b in range(3)])
        return near.all(axis=0) if whole else near.any(axis=0)

    want = image >= 60
    for whole in {"erosion": [True], "dilation": [False], "opening": [True, False], "closing": [False, True]}[op]:
        want = step(want, whole)
    got = {(x.r, x.c) for x in rs.morphology(_cells(spark, [image]), op, 60).collect()}
    assert got == set(zip(*(x.tolist() for x in np.nonzero(want))))


def _regions(mask):
    label = -np.ones(mask.shape, dtype=int)
    for r, c in zip(*np.nonzero(mask)):
        if label[r, c] >= 0:
            continue
        stack, members = [(r, c)], []
        label[r, c] = 0
        while stack:
            a, b = stack.pop()
            members.append((a, b))
            for da in (-1, 0, 1):
                for db in (-1, 0, 1):
                    x, y = a + da, b + db
                    if 0 <= x < mask.shape[0] and 0 <= y < mask.shape[1] and mask[x, y] and label[x, y] < 0:
                        label[x, y] = 0
                        stack.append((x, y))
        key = min(a * 1000 + b for a, b in members)
        for a, b in members:
            label[a, b] = key
    return label


def test_connected_regions_match_flood_fill(spark, sf_dir):
    cells = spark.read.parquet(f"{sf_dir}/image_pixels.parquet").where("image_id <= 3")
    got = raster_jobs.rs.connected_regions(cells).toPandas()
    pix = cells.toPandas()
    for img, g in pix.groupby("image_id"):
        grid = np.zeros((32, 32), dtype=int)
        grid[g["r"], g["c"]] = g["v"]
        want = _regions(grid >= 144)
        sub = got[got["image_id"] == img]
        assert len(sub) == int((grid >= 144).sum())
        assert all(want[r.r, r.c] == r.region for r in sub.itertuples())


def test_area_perimeter_blocks(spark):
    g = np.array([[200, 0, 0], [0, 200, 0], [0, 0, 0]])
    r = rs.area_perimeter(_cells(spark, [g])).first()
    # blocks: (0,0) diagonal pair -> 1; (0,1), (1,0), (1,1) one cell each -> 0.5
    assert r["area"] == (2 + 1 + 1 + 1) / 4 and r["perimeter"] == 1 + 0.5 * 3


def test_opening_removes_specks(spark):
    g = np.zeros((7, 7), dtype=int)
    g[1:5, 1:5] = 200
    g[6, 6] = 200
    opened = {(r["r"], r["c"]) for r in rs.morphology(_cells(spark, [g]), "opening").collect()}
    assert opened == {(r, c) for r in range(1, 5) for c in range(1, 5)}


def test_quantize_laws(spark, sf_dir):
    cells = spark.read.parquet(f"{sf_dir}/image_pixels.parquet").where("image_id <= 3")
    q = rs.grey_level_quantize(cells, 4).join(cells, rs.KEY).toPandas()
    for _, g in q.groupby("image_id"):
        centres = np.unique(g["centre"])
        assert len(centres) <= 4
        for cval in centres:
            assert abs(g[g["centre"] == cval]["v"].mean() - cval) < 1e-9
        d = np.abs(g["v"].to_numpy()[:, None] - centres[None, :])
        assert np.allclose(d.min(axis=1), np.abs(g["v"] - g["centre"]))


def test_template_finds_itself(spark, sf_dir):
    best = raster_jobs.match_template(spark, sf_dir).where("image_id = 1").first()
    assert (best["r0"], best["c0"]) == (10, 10) and abs(best["ncc"] - 1) < 1e-9


def test_half_disc_marks_a_vertical_step(spark):
    g = np.zeros((9, 9), dtype=int)
    g[:, 5:] = 255
    edges = {(r["r"], r["c"]) for r in rs.half_disc_contours(_cells(spark, [g])).where("edge").collect()}
    assert edges and all(3 <= r <= 5 for r, _ in edges)
    assert len(pd.DataFrame(rs.half_disc_contours(_cells(spark, [g])).collect())) == 81


@pytest.mark.parametrize("job,sql", [
    (raster_jobs.local_maxima, rs.LOCAL_MAXIMA_SQL),
    (raster_jobs.histogram_mask, rs.HISTOGRAM_MASK_SQL),
    (raster_jobs.pool_regions, rs.POOL_REGIONS_SQL),
], ids=["local_maxima", "histogram_mask", "pool_regions"])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, which):
    from oracle import assert_same
    d = f"{data_root}/{which}"
    assert_same(job(spark, d), d, sql)


def test_oriented_keypoints_match_numpy(spark):
    rng = np.random.default_rng(3)
    r, c = np.mgrid[:24, :20]
    img = np.round(60 + 150 * np.exp(-((r - 9) ** 2 + (c - 8) ** 2) / 14) + 90 * np.exp(-((r - 17) ** 2 + (c - 14) ** 2) / 5)
                   + rng.integers(0, 12, r.shape)).astype(int)
    got = {(x.r, x.c, x.level): x.orientation for x in rs.oriented_keypoints(_cells(spark, [img])).collect()}
    space = rs.scale_space(_cells(spark, [img])).toPandas()
    points = rs.scale_space_extrema(rs.scale_space(_cells(spark, [img]))).collect()
    assert points and {(p.r, p.c, p.level) for p in points} == set(got)
    for p in points:
        blur = space[space.level == p.level].pivot(index="r", columns="c", values="blurred").to_numpy()
        edge = np.pad(blur, 1, mode="reflect")
        gx, gy = edge[1:-1, 2:] - edge[1:-1, :-2], edge[2:, 1:-1] - edge[:-2, 1:-1]
        sigma, bins = 2 ** (p.level / 2), np.zeros(36)
        steps = [int(np.ceil(1.5 * i * sigma)) for i in range(-3, 4)]
        for dr in steps:
            for dc in steps:
                y, x = p.r + dr, p.c + dc
                if 0 <= y < 24 and 0 <= x < 20:
                    angle = np.degrees(np.arctan2(gy[y, x], gx[y, x])) % 360
                    bins[int(angle // 10) % 36] += np.hypot(gx[y, x], gy[y, x]) * np.exp(-2 * (dr ** 2 + dc ** 2) / (9 * sigma ** 2))
        assert got[p.r, p.c, p.level] == 10 * bins.argmax()


def test_scale_space_reaches_over_tile_borders(spark):
    r, c = np.mgrid[:300, :12]
    bumps = [np.exp(-((r - y) ** 2 + (c - 6) ** 2) / 14) for y in (100, 250, 256, 262)]
    img = np.round(60 + 150 * sum(bumps) + np.random.default_rng(4).integers(0, 9, r.shape)).astype(int)  # made-up test raster
    space = rs.scale_space(_cells(spark, [img])).persist()
    levels = np.stack([_grid(space.where(f"level = {k}"), "blurred", img.shape) for k in range(12)])
    for k in (0, 5):
        w = np.array([t for _, t in rs.gaussian_taps(rs.SCALE_SIGMAS[k])])
        assert np.allclose(levels[k], _correlate(img, np.outer(w, w)))
    dog, want = np.diff(levels, axis=0), set()
    for k, y, x in np.ndindex(9, 298, 10):
        near = dog[k:k + 3, y:y + 3, x:x + 3]
        at = near[1, 1, 1]
        if abs(at) > 2 and at in (near.max(), near.min()) and (near == at).sum() == 1:
            want.add((y + 1, x + 1, k + 1))
    assert any(y > 250 for y, _, _ in want)
    assert {(p.r, p.c, p.level) for p in rs.scale_space_extrema(space).collect()} == want
    # A keypoint's orientation doesn't depend on where the tiles are cut.
    turned = {(p.r, p.c, p.level): p.orientation for p in rs.oriented_keypoints(_cells(spark, [img])).collect()}
    moved = {(p.r - 150, p.c, p.level): p.orientation for p in rs.oriented_keypoints(
        _cells(spark, [np.pad(img, ((150, 0), (0, 0)), mode="reflect")])).collect()}
    assert set(turned) == want and {k: v for k, v in moved.items() if k in want and k[0] > 200 and k[2] < 5} == {
        k: v for k, v in turned.items() if k[0] > 200 and k[2] < 5}
