"""A small study dataset with edge cases in every table.

All measurements, files and models are synthetic test data, including the corrupted lines.
"""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from curvefold.jobs.tables import CORE_FEATURE_TYPES, CORE_FEATURES, SCHEMAS

NAN, INF = math.nan, math.inf
EXTRA_FEATURES = ("constant", "empty", "large mean", "lot.no")

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<DOUBLE>": pa.list_(pa.float64()),
}
_POINT_TYPES = {
    "row_id": "BIGINT",
    "formulation_no": "BIGINT",
    **CORE_FEATURE_TYPES,
    **dict.fromkeys(EXTRA_FEATURES, "DOUBLE"),
    "q_perc": "DOUBLE",
}

# Skewed group sizes: one formulation has a third of the rows, several tie, and some have one row.
_GROUP_SIZES = [130, 29, 13, 13, 13, *[9] * 12, *[6] * 10, 4, 4, 2, 1, 1, 1]


def to_arrow_table(table_name: str, rows: list) -> pa.Table:
    """Convert dict or tuple rows to an Arrow table with the named study table's schema."""
    column_types = (
        _POINT_TYPES
        if table_name == "release_points"
        else dict(column.split() for column in SCHEMAS[table_name].split(", "))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(column_types, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in column_types.items()}
        ),
    )


def _make_curve(
    rng: random.Random, formulation_no: int | None, n_points: int
) -> list[dict]:
    features = {
        name: rng.randint(1, 4) if dtype == "BIGINT" else round(rng.uniform(0.5, 9), 1)
        for name, dtype in CORE_FEATURE_TYPES.items()
    }
    features |= {
        "mean_part_size": round(rng.uniform(2, 60), 2),
        "encaps_rate": round(rng.uniform(50, 99), 1),
        "hyper_wiener_index": rng.randint(-4 * 10**9, 4 * 10**9),
        "ph_0_logd": features["ph_1_logd"],
        "diss_add_conc": 0.1,
        "pva_mw": None,
        "constant": 0.1,
        "empty": NAN,
        "large mean": 2.5e8 + rng.random(),
        "lot.no": rng.choice([0.0, -0.0, 1.0]),
    }
    points = []
    for _ in range(n_points):
        time = rng.choice(
            [0.0, 7.0, round(rng.uniform(0, 60), 3), round(rng.uniform(0, 20), 3)]
        )
        released_pct = 100 - features["encaps_rate"] * math.exp(
            -time / (1 + features["mean_part_size"] / 2)
        )
        target = round(released_pct + rng.gauss(0, 3), 3)
        points.append(
            {
                "formulation_no": formulation_no,
                **features,
                "time_days": time,
                "q_perc": target,
            }
        )
    return points


def _corrupt_point(rng: random.Random, point: dict) -> dict:
    for column in (
        "time_days",
        "mean_part_size",
        "encaps_rate",
        "polymer_visc",
        "diss_add_conc",
        "constant",
        "q_perc",
    ):
        if rng.random() < 0.03:
            point[column] = rng.choice([None, NAN, INF, -INF])
    if rng.random() < 0.03:
        point["prod_method"] = None
    return point


def _points(rng: random.Random) -> list[dict]:
    group_ids = rng.sample(
        [-7, 0, 2**40, *range(1, len(_GROUP_SIZES) - 2)], len(_GROUP_SIZES)
    )
    points = [
        point
        for group_id, size in zip(group_ids, _GROUP_SIZES)
        for point in _make_curve(rng, group_id, size)
    ]
    points += _make_curve(rng, None, 5) + [
        point | {"q_perc": None} for point in _make_curve(rng, 500, 3)
    ]
    points = [_corrupt_point(rng, point) for point in points]
    points += rng.sample(points, 6)
    row_ids = rng.sample(range(-20, 2000), len(points))
    return [point | {"row_id": row_id} for point, row_id in zip(points, row_ids)]


def _make_deliveries(rng: random.Random, points: list[dict]) -> list[dict]:
    new_points = [
        point
        for group_id in (1, 2, 900, 901, None)
        for point in _make_curve(rng, group_id, 12)
    ]
    rows = [
        _corrupt_point(rng, point) | {"row_id": 5000 + i}
        for i, point in enumerate(new_points)
    ] + rng.sample(points, 15)
    for update in (
        {"q_perc": 55.5},
        {"q_perc": None},
        {"formulation_no": 901},
        {"formulation_no": None},
    ):
        rows += [row | update for row in rng.sample(rows, 6)]
    # Add a formulation whose only row is reassigned, and an outlier that is later corrected.
    rows += [
        new_points[0] | {"row_id": 6000, "formulation_no": group_id, "q_perc": 50.0}
        for group_id in (902, 900)
    ]
    rows += [
        new_points[1] | {"row_id": 6001, "q_perc": target} for target in (1e12, 40.0)
    ]
    start = datetime(2024, 3, 1, tzinfo=UTC)
    event_times = [
        None,
        start,
        start - timedelta(microseconds=1),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    event_times += [start + timedelta(hours=rng.randrange(120)) for _ in range(8)]
    deliveries = [
        row
        | {
            "delivery_id": 10 + 3 * i,
            "measured_at": rng.choice(event_times),
            "sent_at": start,
            "lab_note": "µ" * (i % 3),
        }
        for i, row in enumerate(rows)
    ]
    deliveries += rng.choices(deliveries, k=20)
    return rng.sample(deliveries, len(deliveries))


def _to_tsv_lines(points: list[dict], header: list[str]) -> list[str]:
    rows = [[point.get(name.strip().lower()) for name in header] for point in points]
    return [
        "\t".join(header),
        *("\t".join("" if cell is None else str(cell) for cell in row) for row in rows),
    ]


def _numbered(files: dict[str, list[str | None]]) -> list[tuple]:
    """Flatten files into (file name, line number, text) rows, skipping missing (None) lines."""
    rows = (
        (file_name, line_no, text)
        for file_name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    )
    return [row for row in rows if row[2] is not None]


def _make_source_files(points: list[dict]) -> dict[str, list[str | None]]:
    header = ["Formulation_no", *CORE_FEATURES, *EXTRA_FEATURES, "Q_perc"]
    reordered_header = [" FORMULATION_NO ", *reversed(CORE_FEATURES[:6]), "Q_PERC"]
    numeric_edge_cases = [
        "1e2",
        "+.5",
        "5.",
        "-0",
        " 7 ",
        "1E-400",
        "1e999",
        "9" * 400,
        "0" * 400,
        "NA",
        "nAn",
        "",
        "inf",
    ]
    numeric_edge_cases += [
        "12,75",
        "3.5d",
        "0x10",
        "1f",
        ".",
        "+",
        "1e",
        "1.2.3",
        "1 2",
        "−3",
        "٣",
        "n.d.",
        " 7",
        "7\x0b",
    ]
    return {
        "inbox/a.txt": _to_tsv_lines(points[:300], header),
        "inbox/süd lab/b.txt": [
            line + "\r" for line in _to_tsv_lines(points[300:], reordered_header)
        ],
        "inbox/spellings.txt": [
            "formulation_no\ttime_days\tTime_Days\tside\tfile_name\t\tÄ`b\tq_perc",
            *(f"3\t{text}\t1\t2\t{text}\t4\t5\t50" for text in numeric_edge_cases),
            *(
                f"{text}\t1\t1\t2\t3\t4\t5\t50"
                for text in ["+3", "3.0", "1" * 18, "1" * 19, "NA", "x"]
            ),
            *(f"3\t1\t1\t2\t3\t4\t5\t{text}" for text in numeric_edge_cases),
            "formulation_no\ttime_days\tTime_Days\tside\tfile_name\t\tÄ`b\tq_perc",
            *["", " \t\r", "\t" * 7, "3\t1", "3\t1\t1\t2\t3\t4\t5\t50\t"],
        ],
        "inbox/header only.txt": ["formulation_no\tunused\tq_perc"],
        "inbox/headless.txt": [None, "1\t2\t3", ""],
        "inbox/one column.txt": ["q_perc", "5", "6"],
        "inbox/no target.txt": ["formulation_no\ttime_days", "1\t2"],
    }


def _make_fold_files(points: list[dict]) -> dict[str, list[str | None]]:
    files = {}
    for i, batch in enumerate(["old", "kügel 2"]):
        for fold_no in (1, 2, 9, 10, 12)[i:]:
            rows = [
                point
                for point in points[i::2]
                if (1, 2, 9, 10, 12)[(point["formulation_no"] or 0) % 5] == fold_no
            ]
            files[f"{batch}/10cv_orig/t-x_no2_no{fold_no}.txt"] = _to_tsv_lines(
                rows, [*CORE_FEATURES, "Q_perc", "Formulation_no"]
            )
            files[f"{batch}/10cv_FS/t-x_no2_no{fold_no}.txt"] = _to_tsv_lines(
                rows, ["Q_PERC ", *CORE_FEATURES[: 21 - 15 * i]]
            )
    files["old/10cv_FS/t-x_no2_no1.txt"][3:4] = ["", "cut", "\t\r"]
    del files["old/10cv_orig/t-x_no2_no2.txt"][-4:]
    del files["kügel 2/10cv_orig/t-x_no2_no9.txt"]
    files["old/10cv_FS/t-a_no010.txt"] = files["old/10cv_FS/t-x_no2_no10.txt"][:3]
    files["old/10cv_orig/t-y_no9.txt"] = files["old/10cv_orig/t-x_no2_no10.txt"][:3]
    files["empty/10cv_FS/t-_no3.txt"] = ["q_perc"]
    files["empty/10cv_orig/t-_no4.txt"] = [None, "1\t2"]
    for ignored_path in (
        "10cv_FS/x_no1.txt",
        "10cv_FS/t-x_no1.txt.bak",
        "10cv_FS/t-notes.txt",
        "10cv_fs/t-x_no1.txt",
    ):
        files[f"other/{ignored_path}"] = files["old/10cv_FS/t-x_no2_no9.txt"]
    files["other/10cv_FS/t-x_no1234567890.txt"] = files["old/10cv_FS/t-x_no2_no9.txt"]
    return files


def _make_attributions(rng: random.Random, points: list[dict]) -> list[tuple]:
    rows = []
    for row_id in [*(point["row_id"] for point in points[::2]), -999, 9999]:
        contributions = [
            rng.choice([0.0, 0.0, 1.5, -1.5, NAN, INF, None, *[rng.gauss(0, 4)] * 8])
            for _ in range(23)
        ]
        contributions[7], contributions[9] = 0.0, NAN
        rows.append(
            (
                row_id,
                rng.choice([55.0] * 9 + [NAN]),
                contributions[: rng.choice([21] * 9 + [0, 3, 23])],
            )
        )
    return rows + rng.choices(rows, k=15)


def _make_trials() -> list[tuple]:
    errors_by_run = [
        [20, 18, 18, 19],
        [20, 15, 10],
        [16, 17],
        [14, 12],
        [None, NAN],
        [-INF, NAN, 30, 0, 0],
        [30 - n / 4 for n in range(70)],
    ]
    finished_at = datetime(2024, 1, 1, tzinfo=UTC)
    rows = [
        (run, trial, 100 * run + trial, rmse, finished_at)
        for run, errors in enumerate(errors_by_run)
        for trial, rmse in enumerate(errors, 1)
    ]
    return rows + rows[:6]


def _make_search_log(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    feature_names = [
        "time_days",
        "Time_Days",
        "diss_ph",
        "a.b c",
        "größe",
        "intercept",
        "x",
        "y",
    ]
    models, variables = [], []
    for run in range(8):
        families = rng.choices(
            ["linear", "forest", "boosted", "network"], k=25 if run == 0 else 4
        )
        base_model_ids = [f"{rng.choice('aZé')}{run}_{i}" for i in range(len(families))]
        for model_id, family in zip(base_model_ids, families):
            errors = [
                rng.choice([None, NAN, 0.0, 5.0, *[rng.uniform(3, 9)] * 4]),
                rng.choice([None, -INF, 15.0, 15.0, 18.0]),
            ]
            models.append(
                (model_id, run, family, None, *([NAN, NAN] if run == 7 else errors))
            )
            for name in (
                []
                if family == "network"
                else [
                    *rng.sample(feature_names, rng.randint(1, 8)),
                    "Intercept",
                ]
            ):
                importance = rng.choice(
                    [None, NAN, *[0.0 if run == 6 else rng.uniform(0, 50)] * 6]
                )
                variables.append(
                    (
                        model_id,
                        name,
                        importance,
                        rng.choice([None, INF, *[rng.gauss(0, 2)] * 6]),
                    )
                )
        for ensemble_no, meta_family in enumerate(
            ["linear", "boosted", None][: run % 4]
        ):
            model_id = f"e{run}_{ensemble_no}"
            models.append(
                (
                    model_id,
                    run,
                    "ensemble",
                    meta_family,
                    4.0,
                    NAN if run == 7 else rng.choice([12.0, 15.0, 20.0]),
                )
            )
            members = {
                *rng.sample(base_model_ids, 3),
                models[0][0],
                "unlisted",
                "lost",
                "e1_0",
                "Intercept",
            }
            variables += [
                (model_id, name, rng.uniform(0, 9), rng.choice([0.0, rng.random()]))
                for name in sorted(members)
            ]
    models.append(("hollow", 8, "ensemble", "linear", 1.0, 1.0))
    return models, [
        *variables,
        ("unlisted", "x", 3.0, -1.0),
        ("unlisted", "z", 1.0, None),
    ]


def _saved_models(rng: random.Random, points: list[dict]) -> dict[str, list[tuple]]:
    models = [
        (f"{family}_{n}", family, 30.0 + n)
        for family in ("linear", "forest", "boosted")
        for n in (1, 2)
    ]
    models += [("ensemble_best", "ensemble", -2.0), ("ensemble_all", "ensemble", NAN)]
    terms = [
        ("linear_1", "time_days", 1.1, 15.0),
        ("linear_1", "mean_part_size", -0.4, 30.0),
        ("linear_1", "pva_mw", 0.5, 4.0),
    ]
    terms += [
        ("linear_1", "q_perc", 2.0, 3.0),
        ("linear_1", "Time_Days", 1.0, 1.0),
        ("linear_1", "c_no", NAN, 1.0),
    ]
    terms += [
        ("linear_2", "time_days", 0.9, INF),
        ("linear_2", "hyper_wiener_index", 1e-9, 0.0),
        ("forest_2", "s_no", 1.0, 0.0),
    ]
    weights = {
        "linear_1": 0.3,
        "forest_1": 0.0,
        "boosted_1": 0.8,
        "ensemble_all": 5.0,
        "lost": 5.0,
        "time_days": 5.0,
    }
    terms += [("ensemble_best", name, weight, 9.0) for name, weight in weights.items()]
    terms += [("ensemble_all", model_id, 0.2, 0.0) for model_id, _, _ in models[:6]]
    nodes = []
    split_features = [
        *CORE_FEATURES[:4],
        "time_days",
        "time_days",
        "polymer_visc",
        "q_perc",
    ]
    for model_id, _, _ in models[2:6]:
        for tree_no in range(1, 5):
            for node_no in range(1, 16):
                feature = (
                    rng.choice(split_features)
                    if node_no < 8 and rng.random() < 0.9
                    else None
                )
                threshold = (
                    rng.choice(
                        [
                            point[feature]
                            for point in points
                            if point[feature] is not None
                        ]
                    )
                    if feature
                    else 0
                )
                value = (
                    threshold if feature else rng.choice([NAN, *[rng.gauss(5, 6)] * 9])
                )
                if rng.random() < 0.95:
                    gain = rng.choice([NAN, *[rng.uniform(0, 100)] * 9])
                    nodes.append(
                        (
                            model_id,
                            tree_no,
                            node_no,
                            feature,
                            float(value),
                            rng.random() < 0.5,
                            gain,
                        )
                    )
    return {"saved_models": models, "saved_terms": terms, "saved_nodes": nodes}


def write_edge_case_study(output_dir: Path, seed: int = 7) -> None:
    """Write each study table to a Parquet file in the output directory."""
    rng = random.Random(seed)
    points = _points(rng)
    search_models, model_variables = _make_search_log(rng)
    tables = {
        "release_points": points,
        "incoming_points": _make_deliveries(rng, points),
        "source_lines": _numbered(_make_source_files(points)),
        "fold_lines": _numbered(_make_fold_files(points)),
        "stored_attributions": _make_attributions(rng, points),
        "search_trials": _make_trials(),
        "search_models": search_models,
        "model_variables": model_variables,
        **_saved_models(rng, points),
    }
    for name, rows in tables.items():
        pq.write_table(
            to_arrow_table(name, rng.sample(rows, len(rows))),
            output_dir / f"{name}.parquet",
        )
