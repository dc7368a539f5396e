"""Generate a small archive with frequent data quality issues and key skew: one hot key holds a third of each table.

All rows are synthetic test data, including the deliberately corrupted text.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from snapsync.film import CREDITS, CREWS, EPISODES, PEOPLE, RATINGS, TABLES, TITLES
from snapsync.spec import TableSpec
from tests.support import WEEKS, write_archive

BLANKS = [None, "", "\\N"]
TITLE_KEYS = [f"tt{n}" for n in range(24)] + ["TT1", "tt1 ", "t", "tt🎬"]
PERSON_KEYS = [f"nm{n}" for n in range(14)] + ["NM1"]
NUMBERS = ["1", "01", "2", "3", "7", "0", "150", "1999", "70000", "999999999"] * 3
NUMBERS += ["1234567890", "-3", "1e3", " 5", "５", "NA", "5\x85"]
RATING_TEXTS = ["5.7", "05.7", "10.0", "1.0", "8.1"] * 3 + ["7", "7.55", '"6.1', "NaN"]
NAMES = [
    "Zoë Ash",
    "Zoë Ash",
    "ZOE ASH",
    " zoe  ash",
    "Zoe\xa0Ash",
    "Zo Ash",
    "Йон Ли",
    "한글",
    "🎬",
    " ",
    "a",
]
NAMES += ["한글", "A\\Nn", 'say "hi', "a\x1fb", "back\\", "ﬁn", "fin"]
TOKENS = [
    "Drama",
    "drama",
    "Dráma",
    " Drama ",
    "News",
    "News\\N",
    "\\N",
    "",
    "War",
    "War\xa0",
    "ｚ",
    "🎬",
    "x" * 65,
]
CHARACTERS = [
    '["A"]',
    '["A","A","",null,"B, the \\"Elder\\""]',
    ' [ "Z\\u00e9" , null ] ',
    "[]",
    "[null]",
    '["A"',
    "A",
]
CHARACTERS += [
    "['A']",
    '["A",1]',
    '[["A"]]',
    '["A"] x',
    '["A",]',
    '"A"',
    "null",
    '["\\x"]',
    '{"a":"b"}',
]
FOLDERS = ["007", "7", "a b%2F+[1]", "x=é"]

# Table spec -> (delivery weeks, rows per week).
DELIVERIES = {
    PEOPLE: ([0, 1, 2, 3], 24),
    TITLES: ([0, 1, 3], 45),
    CREWS: ([0, 1, 2, 3], 30),
    EPISODES: ([1, 2], 24),
    CREDITS: ([0, 2, 3], 170),
    RATINGS: ([0, 1, 2, 3], 40),
}


class _CellGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.remembered: dict[tuple, str | None] = {}

    def hot(self, values: list[str]) -> str:
        return values[0] if self.random.random() < 1 / 3 else self.random.choice(values)

    def listed(self, values: list[str]) -> str:
        return ",".join(
            self.random.choices([*values, "", "\\N"], k=self.random.randint(1, 5))
        )

    def value(self, column: str) -> str:
        choice = self.random.choice
        generators = {
            "tconst": lambda: self.hot(TITLE_KEYS),
            "parenttconst": lambda: self.hot([*TITLE_KEYS[1:9], "tt404"]),
            "nconst": lambda: self.hot(PERSON_KEYS),
            "ordering": lambda: self.hot(["1", "01", "2", "3", "4", "5", "6", "7"]),
            "primaryname": lambda: choice(NAMES),
            "primarytitle": lambda: choice(NAMES),
            "originaltitle": lambda: choice(NAMES),
            "job": lambda: choice(NAMES + TOKENS),
            "genres": lambda: self.listed(TOKENS),
            "primaryprofession": lambda: self.listed(TOKENS),
            "knownfortitles": lambda: self.listed([*TITLE_KEYS, "tt404"]),
            "directors": lambda: self.listed([*PERSON_KEYS, " nm404"]),
            "writers": lambda: self.listed(PERSON_KEYS),
            "titletype": lambda: choice(["movie", "movie", "short", "tvEpisode"]),
            "category": lambda: choice(["director", "actor", "Director"]),
            "characters": lambda: choice(CHARACTERS),
            "averagerating": lambda: choice(RATING_TEXTS),
            "isadult": lambda: choice(["0", "1", "2", "true"]),
            "birthyear": lambda: choice(["1970", "01970", "NA"]),
            "seasonnumber": lambda: choice(["1", "01", "1", "0", "70000", "NA"]),
        }
        return generators.get(column, lambda: choice(NUMBERS))()

    def row(self, spec: TableSpec, ensure_valid: bool = False) -> list[str | None]:
        """Generate a row that mostly reuses its key's previous payload. `ensure_valid` prevents constraint violations."""
        key = [self.value(name) for name in spec.key]
        cells = [*key]
        for name in spec.payload:
            cache_key = (spec.name, name, *key)
            if cache_key not in self.remembered or self.random.random() < 0.4 / len(
                spec.payload
            ):
                self.remembered[cache_key] = (
                    None if self.random.random() < 0.15 else self.value(name)
                )
            cells.append(self.remembered[cache_key] or self.random.choice(BLANKS))
        if not ensure_valid and self.random.random() < 0.12:
            cells[self.random.randrange(len(cells))] = self.random.choice(
                [*BLANKS, "é" * 13, "🎬" * 8, "w" * 300]
            )
        return cells


def _generate_feed_lines(generator: _CellGenerator) -> pa.Table:
    rng, lines = generator.random, []
    for week, folder, spec in (
        (w, f, s)
        for w in WEEKS[:3]
        for f in FOLDERS
        for s in TABLES
        if rng.random() < 0.6
    ):
        spec_header = [field.header for field in spec.fields]
        header_variants = [
            spec_header[::-1],
            [*spec_header, "note"],
            spec_header[:-1],
            spec_header[1:],
            [*spec_header, spec_header[0]],
            [""],
        ]
        header = rng.choice([spec_header] * 5 + header_variants)
        file_lines = ["\t".join(header)]
        for _ in range(rng.choice([0, 6, 12, 12, 20])):
            row = dict(zip(spec_header, generator.row(spec), strict=True))
            line = "\t".join(row.pop(name, "other") or "" for name in header)
            file_lines.append(
                rng.choice(
                    [line] * 16
                    + ["", f"{line}\t", line.rpartition("\t")[0], file_lines[0]]
                )
            )
        file_name = rng.choice(
            [spec.file_name] * 12 + [f"_old {spec.name}.gz", spec.file_name.upper()]
        )
        line_ending = rng.choice(["", "", "\r"])
        lines += [
            (line_no, week, folder, file_name, text + line_ending)
            for line_no, text in enumerate(file_lines)
        ]
    lines.sort(key=lambda line: line[0])
    columns = ["line_id", "snapshot_date", "folder", "file_name", "line_text"]
    rows = [
        dict(zip(columns, (2 * i, *line[1:]), strict=True))
        for i, line in enumerate(lines)
    ]
    return pa.Table.from_pylist(rng.sample(rows, len(rows)))


def _vectors(rng: random.Random, id_column: str, n_random: int) -> pa.Table:
    vectors = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(n_random)]
    duplicates = [vectors[0]] * (n_random // 2) + [[4 * x for x in vectors[1]]]
    invalid_vectors = [
        None,
        [],
        [0.0] * 64,
        [1.0] * 63,
        [None] + [1.0] * 63,
        [float("nan")] * 64,
        [float("inf")] * 64,
    ]
    all_vectors = vectors + duplicates + invalid_vectors
    ids = rng.sample(range(len(all_vectors)), len(all_vectors))
    return pa.table(
        {id_column: ids, "embedding": pa.array(all_vectors, pa.list_(pa.float32()))}
    )


def _generate_auxiliary_tables(generator: _CellGenerator) -> dict[str, pa.Table]:
    rng = generator.random
    start = datetime(2025, 3, 1)

    def random_timestamp() -> datetime | None:
        return rng.choice(
            [
                None,
                *(
                    start + timedelta(days=rng.randrange(26), hours=hour)
                    for hour in (0, 0, 9, 23)
                ),
            ]
        )

    requests = []
    for request_id in range(150):
        column = rng.choice(["primaryname", "tconst", "startyear", "genres"])
        term = rng.choice(
            [generator.value(column)] * 12 + [*BLANKS, "War", "zoe ahs", "y" * 700]
        )
        by_column = rng.choice([column] * 15 + [None, "other"])
        requests.append(
            {
                "request_id": request_id,
                "asked_at": random_timestamp(),
                "by_column": by_column,
                "term": term,
            }
        )
    events = [
        {
            "event_id": rng.randrange(20),
            "ts": random_timestamp(),
            "user_id": rng.choice([None, 1, 1, 2, 3]),
            "event_type": rng.choice([*BLANKS, "view", "view", "View"]),
            "props": rng.choice([*BLANKS, "{}", '{"k": 1}']),
        }
        for _ in range(300)
    ]
    texts = [rng.choice([None, "", "?!", *NAMES, "🎬 word " * 400]) for _ in range(50)]
    return {
        "feed_lines": _generate_feed_lines(generator),
        "lookup_requests": pa.Table.from_pylist(requests + requests[:20]),
        "events": pa.Table.from_pylist(events + events[:30]),
        "known_genres": pa.table(
            {
                "genre_id": [9, 4, 30, 12],
                "genre_name": ["Drama", "DRÁMA", "War", "Retired"],
            }
        ),
        "query_vectors": _vectors(rng, "query_id", 8),
        "embeddings": _vectors(rng, "vec_id", 40),
        "documents": pa.table(
            {"doc_id": range(50), "text": texts, "lang": pa.nulls(50, pa.string())}
        ),
        "benchmark": pa.table({"item_id": [1, 2], "text": ["zoe ash", "WORD word"]}),
    }


def write_edge_case_archive(output_dir: Path, seed: int = 7) -> str:
    """Write all test tables. Week 1 has no invalid rows, and every crew row in week 2 has a null key."""
    generator = _CellGenerator(seed)
    for spec, (weeks, n_rows) in DELIVERIES.items():
        rows = [
            [
                week,
                week * 168 + generator.random.choice([0, 24, 24, 25, 48, 49, 168, 400]),
                *generator.row(spec, week == 1),
            ]
            for week in weeks
            for _ in range(n_rows)
        ]
        if spec == CREWS:
            rows = [[*row[:2], "\\N", *row[3:]] if row[0] == 2 else row for row in rows]
        write_archive(output_dir, spec, generator.random.sample(rows, len(rows)))
    for name, table in _generate_auxiliary_tables(generator).items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
