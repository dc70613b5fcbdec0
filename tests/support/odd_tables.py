"""Small test tables covering the edge cases their schemas allow.

All rows are synthetic, and the malformed lines are intentional.
"""

import random
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from trendlearn.sources.tables import SCHEMAS, table_path
from trendlearn.sources.trending_csv import FIELDS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
}

VIDEOS = [f"v{number}" for number in range(150)] + [
    "",
    " v1",
    "V1",
    "a:b",
    "#ERROR!",
    "🎵",
    "～",
]
COUNTRIES = ["GB", "US"] * 4 + ["CA", "CA", "gb", "US ", "", "ÅL"]
CATEGORIES = ["Music"] * 6 + [
    "News",
    "News",
    "Kids' Corner",
    'Say "hi", it\'s \\',
    "",
    " Music",
]
VALID_DATES = [
    "23.31.12",
    "24.1.1",
    "24.01.01",
    " 24.07.01\t",
    "\v24.8.01\r",
    "24.29.02",
    "99.1.12",
]
INVALID_DATES = [
    "23.29.02",
    "24.0.1",
    "24.1.13",
    "2024.01.01",
    "4.01.01",
    "24.001.1",
    "٢٤.١.١",
    "",
]
VIEWS = [0, 1, 9, 10, 90, 100, 100, 999, 1000, 25_000, 3_000_000_000]
INVALID_VIEWS = ["", "n/a", "3.1M", "12,408", "-5", "+5", "1e3", "9" * 19, "１２"]
INVALID_NUMBERS = [
    "",
    "256",
    "-1",
    "+1",
    " 1",
    "1 ",
    '"1"',
    "1.0",
    "1e1",
    "null",
    "٣",
    "9" * 12,
    "\r1",
]


def write_table(path, table_name, rows):
    """Write dict rows as Parquet using the schema of ``table_name``; missing fields are null."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        [(column, ARROW_TYPES[type_name]) for column, type_name in columns]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(output_dir, rows_by_table):
    """Write all tables; those missing from ``rows_by_table`` are written empty."""
    for name in SCHEMAS:
        write_table(table_path(output_dir, name), name, rows_by_table.get(name, []))
    return str(output_dir)


def make_line_rows(lines_by_file):
    """Convert ``{file_id: lines}`` into one table row per line, with its byte offset."""
    rows = []
    for file_id, lines in lines_by_file.items():
        offset = 0
        for line in lines:
            dataset = "test" if file_id % 2 else "train"
            rows.append(
                dict(file_id=file_id, byte_offset=offset, dataset=dataset, line=line)
            )
            offset += len(line.encode()) + 1
    return rows


def make_edge_case_rows():
    rng = random.Random(7)
    images = _generate_images(np.random.default_rng(7))
    sizes = {0: 150, 1: 50, 2: 90, 3: 25}
    samples = {
        file_id: [next(images) for _ in range(size)] for file_id, size in sizes.items()
    }
    label_files = {
        file_id: [_format_label(rng, label) for label, _ in pairs]
        for file_id, pairs in samples.items()
    }
    label_files = {
        0: label_files[0][:-9],
        1: label_files[1] + ["4"],
        2: label_files[2],
        9: ["1"],
    }
    tables = {
        "trending_videos": [_random_trending_row(rng) for _ in range(2500)],
        "trending_lines": make_line_rows(
            {
                5: [_random_trending_line(rng) for _ in range(1200)],
                -3: [_random_trending_line(rng) for _ in range(500)],
                8: [",".join(FIELDS)],
            }
        ),
        "digit_lines": make_line_rows(
            {
                file_id: [_make_labeled_line(rng, *next(images)) for _ in range(size)]
                for file_id, size in sizes.items()
            }
        ),
        "pixel_lines": make_line_rows(
            {
                file_id: [_format_pixels(rng, pixels) for _, pixels in pairs]
                for file_id, pairs in samples.items()
            }
        ),
        "label_lines": make_line_rows(label_files),
        "digit_train": [
            _make_digit_row(rng, 7 * i - 500, *next(images)) for i in range(260)
        ],
        "digit_test": [_make_digit_row(rng, 3 * i, *next(images)) for i in range(80)],
        "prediction_log": [_random_log_row(rng) for _ in range(900)],
        "sample_classes": [
            dict(
                sample_id=sample,
                label=rng.choice([0, 0, 1, 2, 3, 12, None]) if sample else 1,
            )
            for sample in range(60)
        ],
    }
    tables["digit_test"].append(dict(sample_id=-1, label=9, pixels=[255] * 784))
    tables["prediction_log"].append(dict(sample_id=1, model="silent"))
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_timestamp(rng):
    return datetime(2023, 10, 1, tzinfo=UTC) + timedelta(
        hours=rng.choice([0, 3, 23, 24, 50])
    )


def _random_trending_record(rng):
    return {
        "video_id": "busy" if rng.random() < 1 / 3 else rng.choice(VIDEOS),
        "trending_date": rng.choice(
            INVALID_DATES if rng.random() < 0.1 else VALID_DATES
        ),
        "title": rng.choice(
            ["", "plain", 'a "quoted", title', "back\\", '"', " ヌケ 🎵 "]
        ),
        "category": rng.choice(CATEGORIES),
        "views": rng.choice(VIEWS),
        "country": rng.choice(COUNTRIES),
        "likes": 1,
        "dislikes": 2,
        "comment_count": 3,
    }


def _random_trending_row(rng):
    row = {**_random_trending_record(rng), "received_at": _random_timestamp(rng)}
    if rng.random() < 0.03:
        row["views"] = -row["views"]
    row = {name: None if rng.random() < 0.04 else value for name, value in row.items()}
    return {**row, "publish_time": row["received_at"]}


def _random_trending_line(rng):
    row = {
        **_random_trending_record(rng),
        "description": 'long "" text, ' * rng.choice([0] * 200 + [3000]),
    }
    if rng.random() < 0.15:
        row["views"] = rng.choice(INVALID_VIEWS + ["007", "0100", " 9\t"])
    fields = [str(row.get(name, "")) for name in FIELDS]
    line = ",".join(_format_csv_field(rng, field) for field in fields)
    if rng.random() > 0.12:
        return line
    header = ",".join(FIELDS)
    offset = rng.randrange(len(line))
    malformed = [
        "",
        line[:offset],
        line[offset:],
        line + ",",
        f'x"{line}',
        f'"x"{line}',
        f'{line}"',
    ]
    headers = [header, header.replace("video_id", '" video_id"'), "video_id,x"]
    return rng.choice([*malformed, *headers, "," * 13])


def _format_csv_field(rng, text):
    if '"' in text or "," in text or rng.random() < 0.1:
        return '"' + text.replace('"', '""') + '"'
    return text


def _generate_images(rng):
    """Yield noisy variants of nine patterns; a third duplicate one image with varying labels."""
    patterns = rng.integers(0, 256, (9, 784)) * (rng.random((9, 784)) < 0.2)
    while True:
        label, draw = int(rng.integers(9)), rng.random()
        noisy = patterns[label] + rng.normal(0, 60, 784) * (patterns.max(axis=0) > 0)
        pixels = patterns[0] if draw < 1 / 3 else noisy.clip(0, 255) * (draw > 0.38)
        yield label, pixels.astype(int).tolist()


def _format_label(rng, label):
    if rng.random() < 0.08:
        return rng.choice(["", "?", "10", " 1", "-0", f"00{label}"])
    return str(label)


def _format_pixels(rng, pixels):
    fields = list(map(str, pixels))
    draw = rng.random()
    if draw < 0.1:
        fields[rng.choice([0, 400, 783])] = rng.choice(
            INVALID_NUMBERS + ["007", "0" * 30]
        )
    elif draw < 0.14:
        fields = rng.choice([[], fields[:-1], fields + ["0"], fields + [""]])
    return ",".join(fields)


def _make_labeled_line(rng, label, pixels):
    text = _format_pixels(rng, pixels)
    return text and f"{_format_label(rng, label)},{text}"


def _make_digit_row(rng, sample_id, label, pixels):
    if rng.random() < 0.06:
        label = rng.choice([None, -1, 10])
    if rng.random() < 0.08:
        invalid_suffixes = [[], [None], [-1], [256], [0, 0]]
        pixels = rng.choice(
            [None, [], *(pixels[:-1] + suffix for suffix in invalid_suffixes)]
        )
    return dict(sample_id=sample_id, label=label, pixels=pixels)


def _random_log_row(rng):
    return dict(
        sample_id=0 if rng.random() < 1 / 3 else rng.randrange(70),
        model=rng.choice(["amber", "Amber", "", "slate", "ñ"]),
        prediction=rng.choice([0, 0, 1, 1, 2, 7, -1, -(2**31), None]),
        scored_at=_random_timestamp(rng) if rng.random() < 0.9 else None,
    )
