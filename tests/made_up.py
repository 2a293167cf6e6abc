"""Small input tables for tests. All rows and their data quality issues are synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cohortwise.questionnaire import HEALTH_SURVEY

NAN, INF = math.nan, math.inf
START = datetime(2021, 1, 1, tzinfo=timezone.utc)
TARGET = HEALTH_SURVEY.target
HEADER = ",".join(HEALTH_SURVEY.answer_names)
DEFAULT_PROFILE = {v.name: v.span[0] if v.span else 24.0 for v in HEALTH_SURVEY.answers}

_LONG = pa.int64()
_INT = pa.int32()
_DOUBLE = pa.float64()
_TEXT = pa.string()
_TIMESTAMP = pa.timestamp("us", "UTC")
_ENTRIES_TYPE = pa.list_(pa.struct({"feature": _TEXT, "answer": _DOUBLE}))
SCHEMAS = {
    "survey_responses": dict(
        response_id=_LONG,
        site_id=_LONG,
        survey_year=_INT,
        interviewed_at=_TIMESTAMP,
        received_at=_TIMESTAMP,
        **{v.name: _INT if v.allowed else _DOUBLE for v in HEALTH_SURVEY.answers},
    ),
    "response_design": dict(
        response_id=_LONG, sampling_weight=_DOUBLE, stratum_id=_LONG, unit_id=_LONG
    ),
    "survey_files": dict(
        file_id=_LONG,
        file_name=_TEXT,
        site_id=_LONG,
        received_at=_TIMESTAMP,
        csv_text=_TEXT,
    ),
    "profile_requests": dict(
        request_id=_LONG,
        site_id=_LONG,
        requested_at=_TIMESTAMP,
        model_name=_TEXT,
        threshold=_DOUBLE,
        inputs=_ENTRIES_TYPE,
    ),
    "probability_questions": dict(
        question_id=_LONG,
        asked_at=_TIMESTAMP,
        dataset_variant=_TEXT,
        target_value=_INT,
        conditions=_ENTRIES_TYPE,
    ),
    "experiments": dict(
        experiment_id=_LONG,
        model_name=_TEXT,
        split_name=_TEXT,
        training_strategy=_TEXT,
        threshold=_DOUBLE,
        started_at=_TIMESTAMP,
    ),
    "split_members": dict(response_id=_LONG, split_name=_TEXT, side=_TEXT),
    "holdout_scores": dict(
        experiment_id=_LONG,
        response_id=_LONG,
        y_true=_INT,
        probability=_DOUBLE,
        scored_at=_TIMESTAMP,
    ),
    "codebook": dict(
        variable_name=_TEXT,
        display_name=_TEXT,
        analytical_type=_TEXT,
        variable_role=_TEXT,
        allowed_values=pa.list_(_INT),
        min_value=_DOUBLE,
        min_excluded=pa.bool_(),
        max_value=_DOUBLE,
        integer_only=pa.bool_(),
        unit_name=_TEXT,
    ),
    "code_labels": dict(variable_name=_TEXT, answer_code=_INT, code_label=_TEXT),
    "survey_sites": dict(site_id=_LONG, site_name=_TEXT, area_name=_TEXT),
}


def write_part_file(data_dir: Path | str, name: str, rows: list) -> None:
    """Append a Parquet part file to a table. Rows are dicts or tuples in schema order."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [
        row if isinstance(row, dict) else dict(zip(SCHEMAS[name], row)) for row in rows
    ]
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(records, pa.schema(SCHEMAS[name])), part_path)


def write_tables(data_dir: Path | str, num_parts: int = 2, **tables: list) -> str:
    """Write all input tables to a data directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        for part in range(num_parts):
            write_part_file(data_dir, name, tables.get(name, [])[part::num_parts])
    return str(data_dir)


def make_response(response_id: int, **overrides) -> dict:
    received_at = START + timedelta(hours=31 * (response_id % 1000))
    metadata = dict(
        site_id=1,
        survey_year=received_at.year,
        interviewed_at=received_at,
        received_at=received_at,
    )
    return {"response_id": response_id, **metadata, **DEFAULT_PROFILE, **overrides}


def random_answers(rng: random.Random) -> dict:
    """Generate a valid profile whose target depends on bmi, gen_hlth, high_bp and age."""
    answers = {
        v.name: rng.choice(v.allowed) for v in HEALTH_SURVEY.features if v.allowed
    }
    answers |= {
        name: float(rng.choice([0, 0, 0, 2, 9, 30]))
        for name in ("ment_hlth", "phys_hlth")
    }
    answers["bmi"] = round(rng.lognormvariate(3.3, 0.2), rng.choice([0, 0, 2]))
    answers["education"] = rng.randint(2, 6)
    risk = 0.15 * answers["bmi"] + 0.7 * answers["gen_hlth"] + answers["high_bp"]
    answers[TARGET] = int(
        rng.random() < 1 / (1 + math.exp(8.5 - risk - 0.1 * answers["age"]))
    )
    return answers


def make_edge_case_responses(size: int = 1500, seed: int = 1) -> list[dict]:
    """Generate responses with duplicates, conflicting labels and invalid answers.

    The data is skewed: about a third of the rows share one profile.
    """
    rng = random.Random(seed)
    invalid_answers = [
        {"bmi": value} for value in (None, NAN, INF, -INF, 0.0, -1.0)
    ] + [
        {"ment_hlth": 2.5},
        {"ment_hlth": NAN, "phys_hlth": 88.0},
        {"age": 14},
        {"age": None, "sex": 9},
        {"income": -3},
        {"high_bp": None},
        {TARGET: None},
        {TARGET: 7},
    ]
    profiles = [DEFAULT_PROFILE | {TARGET: 1}, DEFAULT_PROFILE | {"ment_hlth": -0.0}]
    profiles += [DEFAULT_PROFILE | overrides for overrides in invalid_answers * 2]
    while len(profiles) < size:
        existing = rng.choice(profiles)
        new = random_answers(rng)
        options = [
            DEFAULT_PROFILE,
            new,
            existing,
            existing | {TARGET: 1},
            new | rng.choice(invalid_answers),
        ]
        profiles += rng.choices(options, [33, 52, 5, 5, 5])
    rng.shuffle(profiles)
    rows = []
    for i, answers in enumerate(profiles):
        row = make_response(
            3 * i + 1, **answers, site_id=rng.choice([1, 1, 1, 2, 3, 4, 77, None])
        )
        interviewed_at = row["received_at"] - timedelta(
            days=rng.choice([-2, 0, 0, 170])
        )
        rows.append(row | {"interviewed_at": None if i % 50 == 0 else interviewed_at})
    rows.append(make_response(10**12, site_id=5, bmi=97.5))
    rng.shuffle(rows)
    return rows


def entries(**answers) -> list[dict]:
    return [{"feature": name, "answer": value} for name, value in answers.items()]


def _make_edge_case_lists(valid_entries: list[dict]) -> list:
    extras = [
        [None],
        [{"feature": None, "answer": 1}],
        entries(BMI=30),
        entries(**{TARGET: 1}),
        entries(bmi=31.5),
        entries(bmi=24),
        entries(bmi=INF),
        entries(age=2),
        entries(age=1e300),
        entries(sex=0.5),
        entries(fruits=None),
        entries(ment_hlth=NAN),
        entries(ment_hlth=-0.0),
    ]
    prepended = [extra + valid_entries for extra in extras]
    return [
        None,
        [],
        valid_entries[1:],
        *prepended,
        *(valid_entries + extra for extra in extras),
    ]


def make_edge_case_requests(rng: random.Random) -> list[tuple]:
    valid_inputs = entries(
        **{name: DEFAULT_PROFILE[name] for name in HEALTH_SURVEY.required_inputs}
    )
    requests = [
        ("logistic_regression", None, inputs)
        for inputs in _make_edge_case_lists(valid_inputs)
    ]
    requests += [
        (name, None, valid_inputs) for name in (None, "Random_Forest", "tea_leaves")
    ]
    requests += [
        ("random_forest", threshold, valid_inputs)
        for threshold in (NAN, -0.1, 1.5, 0.0, 1.0, None)
    ]
    for _ in range(90):
        answers = random_answers(rng)
        optional = rng.sample(HEALTH_SURVEY.feature_names, 6)
        names = dict.fromkeys([*HEALTH_SURVEY.required_inputs, *optional])
        model = rng.choice(
            ["logistic_regression", "random_forest", "gradient_boosting"]
        )
        requests.append(
            (model, rng.choice([None, 0.2]), entries(**{n: answers[n] for n in names}))
        )
    rows = [
        (request_id, 1, START, *request) for request_id, request in enumerate(requests)
    ]
    return rows + rows[::7] + rows[-1:] * 40


def make_edge_case_questions(rng: random.Random, responses: list[dict]) -> list[tuple]:
    condition_lists = _make_edge_case_lists(entries(age=1, bmi=24))
    for size in [1, 2, 3, 4, 21] * 8:
        row = rng.choice(responses)
        condition_lists.append(
            entries(
                **{n: row[n] for n in rng.sample(HEALTH_SURVEY.feature_names, size)}
            )
        )
    variants = [None, "full_clean_v1", "unique_profile_v1"]
    questions = [
        (v, rng.choice([None, 0, 1]), conditions)
        for conditions in condition_lists
        for v in variants
    ]
    questions += [("raw_v1", 1, []), (None, 2, entries(sex=0))]
    rows = [
        (question_id, START, *question)
        for question_id, question in enumerate(questions)
    ]
    return rows + rows[::9]


def make_edge_case_scores(rng: random.Random, ids: list[int]) -> list[tuple]:
    """Generate distinct, quantized, constant, clustered, perfect, single-class and invalid scores."""
    models = {
        1: lambda y: rng.betavariate(2 + 2 * y, 4),
        2: lambda y: round(20 * rng.betavariate(0.6 + y, 1)) / 20,
        3: lambda y: 0.3,
        4: lambda y: 0.5 + 1e-9 * rng.gauss(y, 1),
        5: float,
        9: lambda y: rng.random(),
    }
    scores = [
        (7, None, 0.5),
        (7, 1, NAN),
        (1, 2, 0.5),
        (1, 0, None),
        (2, 1, 1.01),
        (2, 0, -0.0),
    ]
    scores += [(6, 0, rng.random()) for _ in range(20)]
    for experiment_id, model in models.items():
        labels = [
            int(rng.random() < 0.3) for _ in range(400 if experiment_id == 1 else 120)
        ]
        scores += [(experiment_id, y, model(y)) for y in labels]
    rows = []
    for experiment_id, y, probability in scores:
        response_id = rng.choice([ids[0], ids[0], None, -5, *rng.sample(ids, 6)])
        rows.append(
            (
                experiment_id,
                response_id,
                y,
                probability,
                START + timedelta(rng.random() * 3),
            )
        )
    return rows + rows[::25]


def make_edge_case_files() -> list[tuple]:
    line = ",".join(f"{value:g}" for value in DEFAULT_PROFILE.values())
    other_line = line.replace("24", "31.5")[:-1] + "1"
    valid_csv = f"{HEADER}\n{line}\n{other_line}\n{line}\n"
    table = [row.split(",") for row in valid_csv.splitlines()]
    reformatted = "\r\n\r\n".join(
        ",".join(f'"{cell}"' for cell in reversed(row)) for row in table
    )
    redelivered_texts = [
        "a;b\n1;2",
        None,
        valid_csv,
        valid_csv,
        "\N{BYTE ORDER MARK}" + reformatted,
        f"{HEADER}\n{other_line}\n{line},\n{line.replace('24', ' 2.4E1 ')}",
        f"{valid_csv}{line}\n",
        valid_csv.replace("31.5", "NA"),
        valid_csv.replace("31.5", "-inf").replace(f"{line}\n", f"{line[:-1]}7\n", 1),
        valid_csv.replace("bmi", "BMI"),
    ]
    standalone_texts = [
        None,
        "",
        "\n\r\n",
        "\N{BYTE ORDER MARK}",
        HEADER,
        "a\n1",
        'a,"a"\n1,2,3',
        "a,b\n1,2,3\nx,y",
        "a,b\n1,2,,",
        "a,b\n1,2, ",
        'a,b\n1,2,""',
        'a,b\n"1,5",2',
        'a,b\n"1,2',
        'a,b\n "1",2',
        '"a,x", b ,\n1.,+.5,INF\n   \n,,',
        "a,b\n1,\n0,2",
        "b,a\n2.0,-0\nnUlL,1",
        "a,b\n,1\n0,2",
        "a,b\nn/a,NaN\n1e999,1",
        *(
            f"a,b\n1,{cell}"
            for cell in ("1d", "0x1", "infinity", "-nan", "1e", ".", "\t1", "1 2")
        ),
        "a,b\n1,\N{ARABIC-INDIC DIGIT THREE}",
        "a,b\n1,2\r\r\n",
        f"{HEADER},größe\n{line},1",
        f"{HEADER}\n{line[:9]}\n" + f"{line}\n\n{other_line}\n" * 9,
    ]
    names = [
        "../up.csv",
        "a b+c%.csv",
        "A B+C%.csv",
        "回答" * 200,
        "_hidden",
        "x.gz",
        "",
    ]
    names += [f"{i}.csv" for i in range(len(standalone_texts))]
    rows = [
        (100 - i, "same.csv", 1, START + timedelta(i // 2), text)
        for i, text in enumerate(redelivered_texts)
    ]
    return rows + [
        (200 + i, names[i], None, START, text)
        for i, text in enumerate(standalone_texts[::-1])
    ]


def make_fuzzed_files(num_files: int = 1200) -> list[tuple]:
    """Generate small CSV files from random valid and invalid cells, many sharing a file name."""
    rng = random.Random(5)
    cells = [
        "0",
        "1",
        "1",
        "1.0",
        "2.5",
        "",
        "",
        " ",
        "NA",
        '""',
        '"1"',
        " 1",
        "1.",
        ".5",
        "inf",
    ]
    cells = 3 * cells + [
        "1.1.1",
        "-",
        '"1',
        '1"',
        "e1",
        "1e1",
        "-0",
        "Null",
        '"1,1"',
        "in",
    ]
    rows = []
    for file_id in range(num_files):
        header = rng.sample(["bmi", "age", TARGET], rng.choice([2, 2, 3]))
        row_widths = rng.choices([1, 2, 3, 4], [2, 8, 3, 1], k=rng.randint(1, 3))
        lines = [header, *(rng.choices(cells, k=width) for width in row_widths)]
        text = rng.choice(["\n", "\r\n"]).join(map(",".join, lines))
        rows.append((file_id, f"{file_id % 3 and file_id % 40}.csv", 1, START, text))
    return rows


def _make_lookup_tables() -> dict[str, list]:
    codebook = [
        (v.name, v.name.title(), v.kind, "feature", v.allowed)
        + (v.minimum, v.minimum_excluded, v.maximum, v.integer_only, None)
        for v in HEALTH_SURVEY.answers
        if v.name not in ("ment_hlth", "age", "fruits")
    ]
    codebook += [
        (
            "age",
            "Age",
            "ordinal",
            "feature",
            [1, 2, 9, 14],
            1.0,
            True,
            13.0,
            True,
            "band",
        ),
        ("fruits", "Fruit", "binary", "feature", [], None, False, None, False, None),
        (
            "Bmi",
            "Not a column",
            "binary",
            "feature",
            [0],
            None,
            False,
            None,
            True,
            None,
        ),
    ]
    labels = [
        (v.name, code, f'level {code}, "{v.kind}"')
        for v in HEALTH_SURVEY.answers[1:]
        for code in v.allowed or ()
    ]
    labels += [
        ("income", 9, "refused"),
        ("AGE", 1, "not a column"),
        ("bmi", 24, "typical"),
    ]
    sites = [
        (1, "Nord", "north"),
        (2, "Süd", None),
        (3, "Nord", "north"),
        (6, "Idle", "west"),
    ]
    return dict(codebook=codebook, code_labels=labels, survey_sites=sites)


def make_edge_case_design(ids: list[int]) -> list[tuple]:
    """Generate survey design rows that cover edge cases.

    Includes one large sampling unit, singleton strata, units with no response and invalid rows.
    """
    rng = random.Random(4)
    weights = [
        None,
        NAN,
        INF,
        0.0,
        -2.0,
        *(rng.lognormvariate(4, 0.6) for _ in range(95)),
    ]
    units = [(1, 1)] * 40 + [
        (rng.randint(1, 6), rng.randint(1, 30)) for _ in range(120)
    ]
    units += [(7, 1), (8, 1), (None, 1), (1, None)]
    rows = [(i, rng.choice(weights), *rng.choice(units)) for i in ids[20:]]
    return [*rows, (-5, 1.0, 1, 99), (-6, 1.0, 9, 1)]


def make_edge_case_tables() -> dict[str, list]:
    rng = random.Random(2)
    responses = make_edge_case_responses()
    ids = [row["response_id"] for row in responses]
    sides = ["train"] * 6 + ["test", "test", "Train", None]
    members = [
        (i, "full_random", rng.choice(sides)) for i in rng.choices([*ids, -5], k=1200)
    ]
    members += [(i, "unique_grouped", rng.choice(sides)) for i in rng.sample(ids, 300)]
    members += [
        (ids[0], "train_only", "train"),
        (-5, "nobody", "test"),
        (ids[1], "sideless", None),
    ]
    next_day = START + timedelta(1)
    experiments = [
        (1, "linear", "full_random", "original", 0.35, START),
        (2, "linear", "full_random", "original", 0.15 + 1e-12, START),
        (3, "flat", "unique_grouped", "original", None, START),
        (4, "linear", "unique_grouped", "class_weighted", 0.275, START),
        (5, "perfect", None, "original", NAN, START),
        (6, "linear", "full_random", "original", 0.5, next_day),
        (7, "broken", "full_grouped", None, 0.5, START),
        (8, "never_run", "full_grouped", "original", None, START),
    ]
    return dict(
        survey_responses=responses,
        response_design=make_edge_case_design(ids),
        survey_files=make_edge_case_files(),
        profile_requests=make_edge_case_requests(rng),
        probability_questions=make_edge_case_questions(rng, responses),
        experiments=experiments,
        split_members=members,
        holdout_scores=make_edge_case_scores(rng, ids),
        **_make_lookup_tables(),
    )


def make_tables_without_valid_data() -> dict[str, list]:
    """Generate tables with questions and requests but no valid responses or scores."""
    return make_edge_case_tables() | dict(
        survey_responses=[make_response(1, bmi=NAN, **{TARGET: None})],
        holdout_scores=[(1, 1, None, 0.5, START)],
        survey_files=[],
        split_members=[],
    )
