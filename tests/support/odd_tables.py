"""A small edge-case dataset with nulls, duplicates, ties, hot keys and unparseable text.

All data is synthetic, and the malformed lines are intentional.
"""

import datetime
import json
import math
from pathlib import Path
from random import Random

from tests.support.rows import MONDAY, event, event_line, lines_of, song, write_parquet
from tunehouse.functions.epoch import DAY_MS, HOUR_MS, MINUTE_MS
from tunehouse.sources.inputs import INPUT_TABLES, LOAD_ERROR_LOG, PATH_MAPS
from tunehouse.sources.path_maps import EVENT_MAP, SONG_MAP

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " padded ",
    'a "quote", a comma',
    "back\\slash",
    "two\nlines",
    "\r",
]
# NFC and NFD forms of one letter, and two characters that sort differently by code point and in UTF-16.
EDGE_CASE_TEXTS += ["\u00e9", "e\u0301", "\U0001f3b5", "\uffee"]

_EDGE_CASE_EVENT_VALUES = {
    "ts": [
        "",
        " 1736121600000",
        "1736121600000\n",
        "-5",
        "+5",
        "1.5",
        "0",
        "007",
        "17361216000000",
        "١٢",
        "9" * 13,
    ],
    "length": [
        None,
        "",
        "n/a",
        " 200.5 ",
        "2.005e2",
        "+200.5",
        "200.5d",
        "NaN",
        "Infinity",
        "1e999",
        "-0.0",
        "86400",
    ],
    "page": [None, "nextsong", "NextSong "],
    "userid": [None, "", "07", " 7", "x", "9" * 19],
    "sessionid": [None, ""],
    "iteminsession": [None, "?", "0000000001", "999999999"],
    "status": [None, "404", "503", "5000", " 500"],
    "level": [None, "", "Paid", "paid", "free"],
    "registration": ["1700000000000", "1700000000000.0", ""],
    "useragent": [None, "", '"App/1 (Pad)"', "/ (;)", " Solo ", "App (Open", "(Car/2)"],
    **dict.fromkeys(
        ("artist", "song", "location", "firstname", "lastname", "gender"),
        EDGE_CASE_TEXTS,
    ),
}

_MALFORMED_LINES = [
    "",
    "   ",
    "\t",
    "null",
    "17",
    "[]",
    "{}",
    "not json",
    '{"ts": 1, "song_id": "S1", "artist_id": "A1"',
    '[{"ts": 1, "song_id": "S1", "artist_id": "A1"}]',
    "{'ts': 1, 'song_id': 'S1', 'artist_id': 'A1'}",
    '{"ts": 1, "song_id": "S1", "artist_id": "A1",}',
    '{"ts": 01, "song_id": "S1", "artist_id": "A1"}',
    '{"ts": 1, "song_id": "S1", "artist_id": "A1", "other": NaN}',
    '{"ts": 1, "song_id": "S1", "artist_id": "A1", "other": "\\x"}',
    '{"TS": 1, "Song_Id": "S1", "artist_id": null}',
]

_COORDINATES = [
    (10.0, 179.99),
    (10.0, -179.99),
    (89.99, 0.0),
    (89.99, 170.0),
    (0.0, 0.0),
    (91.0, 0.0),
    (math.nan, 5.0),
]

_ERROR_LINES = [
    None,
    "{",
    '{"userId":""}',
    '{"userId":3',
    '{"userId":33}',
    '"userId" : "07"',
    '{"userid":"3"}',
]
_ERROR_LINES += [
    '{"userId":"3 "}',
    '{"userId":"a"b"}',
    '{"userId":"a"}',
    '{"userId":"userId":3.5',
]


def write_edge_case_tables(data_dir: Path) -> str:
    """Write all input tables to ``data_dir`` and return its path."""
    rng = Random(5)
    catalogue = _generate_catalogue(rng)
    staged = _generate_events(rng, catalogue, sessions=150)
    # One outage spanning midnight, and another after a 15-minute interval with no requests.
    failed = {-20: "7", -5: "", 5: None, 6: "7", 35: "8"}
    staged += [
        event(-300 * DAY_MS + minute * MINUTE_MS, status="503", userid=user)
        for minute, user in failed.items()
    ]
    log_lines = _build_log_lines(
        _generate_events(rng, catalogue, sessions=25) + staged[:40]
    )
    song_lines = _build_song_lines(catalogue)
    tables = {
        "staging_events": staged,
        "staging_songs": catalogue[8:],
        "log_lines": log_lines,
        "song_lines": song_lines,
        "source_objects": _build_object_listing(log_lines + song_lines),
        "load_error_log": _generate_error_log(rng),
        "path_maps": _build_path_maps(),
        "erasure_requests": [
            {"request_id": request_id, "userid": userid, "requested_at": MONDAY}
            for request_id, userid in enumerate(["3", "3", "07", "", None, "1*", 'a"b'])
        ],
    }
    for spec in INPUT_TABLES:
        write_parquet(data_dir / f"{spec.name}.parquet", spec, tables[spec.name])
    return str(data_dir)


def _generate_catalogue(rng: Random) -> list[dict]:
    records = []
    for i in range(70):
        artist = rng.randrange(22)
        latitude, longitude = rng.choice([*_COORDINATES, (None, None), (10.1, 179.9)])
        records.append(
            song(
                song_id=f"S{i}",
                artist_id=f"A{artist}",
                artist_name=rng.choice(
                    [f"Act {artist}"] * 4 + [f" ACT  {artist + 1}", "", None]
                ),
                artist_location=rng.choice(EDGE_CASE_TEXTS),
                artist_latitude=latitude,
                artist_longitude=longitude,
                title=rng.choice([f"Tune {i}"] * 12 + EDGE_CASE_TEXTS),
                duration=rng.choice(
                    [200.5] * 8 + [201.0, 90.0, 0.0, None, math.nan, math.inf]
                ),
                year=rng.choice([None, 0, 1999, -3]),
            )
        )
    reissues = [
        {**record, "song_id": f"{record['song_id']}🎵"} for record in records[10:14]
    ]
    corrections = [{**record, "year": 2020, "title": None} for record in records[14:18]]
    return [
        *records,
        *reissues,
        *corrections,
        *records[20:24],
        *[song(song_id="S9￮")] * 5,
    ]


def _generate_events(rng: Random, catalogue: list[dict], sessions: int) -> list[dict]:
    rows = []
    for _ in range(sessions):
        day = rng.choice([0, 0, 1, 6, 62, rng.randrange(-70, 70)])
        offset_ms = day * DAY_MS + rng.choice([0, 6 * HOUR_MS, 23 * HOUR_MS])
        user = {
            "userid": rng.choice(["7", str(rng.randrange(12)), str(rng.randrange(30))]),
            "sessionid": str(rng.randrange(40)),
            "level": rng.choice(["free", "paid"]),
            "location": rng.choice(["Upton, QA", "Downton, QB"]),
            "useragent": rng.choice(["App/5.2 (Phone OS; phone)", "Web/1 (Desk OS)"]),
        }
        for item in range(rng.randrange(1, 16)):
            track = rng.choice(
                [song(), rng.choice(catalogue[8:16]), rng.choice(catalogue)]
            )
            page = rng.choice(
                ["NextSong"] * 9 + ["Home", "Upgrade", "Upgrade", "Submit Upgrade"]
            )
            title = rng.choice(
                [track["title"]] * 9
                + [f"{track['title']}🎵", f" {track['title']}".upper()]
            )
            song_fields = {
                "artist": track["artist_name"],
                "song": title,
                "length": str(track["duration"]),
            }
            row = event(
                offset_ms, page=page, iteminsession=str(item), **song_fields, **user
            )
            if rng.random() < 0.3:
                column = rng.choice(list(_EDGE_CASE_EVENT_VALUES))
                row[column] = rng.choice(_EDGE_CASE_EVENT_VALUES[column])
            rows += [row] * rng.choice([1] * 9 + [2])
            offset_ms += rng.choice(
                [0, 1, 100_250, 200_500, 30 * MINUTE_MS, 30 * MINUTE_MS + 1, HOUR_MS]
            )
    return rows + [
        event(**{column: value})
        for column, values in _EDGE_CASE_EVENT_VALUES.items()
        for value in values
    ]


def _build_log_lines(events: list[dict]) -> list[dict]:
    edge_case_lines = [
        '  {"ts" : 1736121600000, "userId": 7, "page": "Home", "registration": 1700000000000.5, "length": 0.0001}',
        '{"ts": "", "userId": "\\u0037", "song": {"b":[1,true],"a":null}, "status": false, "device": {"ts": 1}}',
        '{"device": {"ts": 1}, "userid": "8"}',
        json.dumps({"ts": 5, "artist": "é" * 128, "big": 10**30}),
        json.dumps({"ts": None, "artist": "é" * 129, "song": "x" * 257}),
    ]
    event_lines = list(map(event_line, events))
    return [
        *lines_of("log_data/2025/a.json", event_lines[::2] + _MALFORMED_LINES),
        *lines_of(
            "log_data_retry/b.json",
            event_lines[1::2] + event_lines[:30] + edge_case_lines,
        ),
        *lines_of("log_data/2025/broken.json", _MALFORMED_LINES),
        *lines_of("log-data/c.json", event_lines[:5]),
        *lines_of("loose", ["{}"]),
    ]


def _build_song_lines(catalogue: list[dict]) -> list[dict]:
    overrides = [
        *[
            {"year": year}
            for year in (
                "1999",
                "+7",
                "x",
                "",
                1999.0,
                1000.0,
                19.5,
                2**31,
                -(2**31),
                True,
            )
        ],
        *[
            {"duration": duration}
            for duration in ("2e2", 200, "NaN", "1e999", "1d", [1])
        ],
        {"song_id": 12, "title": {"en": "x", "de": "y"}},
        {"song_id": None, "artist_id": None, "title": "x" * 300, "num_songs": "one"},
    ]
    records = [
        *catalogue[:20],
        *catalogue[:3],
        *[song(**{"song_id": "S500", **override}) for override in overrides],
    ]
    nested = [
        {
            "artist": {"id": "A1", "geo": [1.5, 2]},
            "track": {"id": "S1", "why?": "x", "year": year},
        }
        for year in (2001, 2001.0, "2001", None)
    ]
    nested += [
        {"artist": {"id": "A2", "geo": "none"}, "track": {"id": 5}},
        {"artist": [], "track": None},
    ]
    return [
        *lines_of(
            "song_data/A/a.json",
            [json.dumps(record, separators=(",", ":")) for record in records],
        ),
        *lines_of("song_data_old/b.json", _MALFORMED_LINES),
        *lines_of("feed_%/c.json", [*map(json.dumps, nested), *_MALFORMED_LINES]),
        *lines_of("log-data/c.json", ["{}"]),
    ]


def _build_object_listing(lines: list[dict]) -> list[dict]:
    sizes = {}
    for line in lines:
        sizes[line["object_key"]] = (
            sizes.get(line["object_key"], 0) + len(line["raw_line"].encode()) + 1
        )
    del sizes["log_data_retry/b.json"]
    sizes |= {
        "loose": 9,
        "song_data/": 0,
        "song_data/half": 1_000_500,
        "log_data/odd": -1500,
        "x/log_data": 2**62,
    }
    return [
        {
            "object_key": key,
            "bucket": "landing",
            "size_bytes": size,
            "last_modified": MONDAY,
        }
        for key, size in sizes.items()
    ]


def _generate_error_log(rng: Random) -> list[dict]:
    rows = []
    for _ in range(60):
        load_id = rng.randrange(3)
        location = (rng.choice(["a.json", "b.json"]), rng.randrange(1, 4))
        line = _ERROR_LINES[len(rows) % len(_ERROR_LINES)]
        details = (
            rng.choice([None, "ts", "ts "]),
            None,
            rng.choice([None, 3]),
            line,
            rng.choice(EDGE_CASE_TEXTS),
        )
        start_time = MONDAY + datetime.timedelta(days=load_id)
        error = (
            load_id,
            start_time,
            *location,
            *details,
            rng.choice([11, 12]),
            " padded ",
        )
        rows.append(dict(zip(LOAD_ERROR_LOG.columns, error)))
    return rows + rows[:20]


def _build_path_maps() -> list[dict]:
    nested = [
        "$['artist']['id']",
        "$['artist']['geo'][0]",
        None,
        "$['artist']['geo'][1]",
        "$.artist.id",
    ]
    nested += [
        "$['artist']['geo'][2]",
        "$[0]",
        "$['track']['id']",
        "$['track']['why?']",
        "$['track']['year']",
    ]
    maps = [
        ("events", "staging_events", "log_data", list(EVENT_MAP.jsonpaths)),
        ("songs", "staging_songs", "song_data", list(SONG_MAP.jsonpaths)),
        (
            "id_twice",
            "staging_songs",
            "",
            [*SONG_MAP.jsonpaths[:8], "$['song_id']", "$['year']"],
        ),
        (
            "two_cases",
            "staging_songs",
            "song",
            [*SONG_MAP.jsonpaths[:8], "$['Song_Id']", "$['year']"],
        ),
        ("nested", "staging_songs", "feed_%", nested),
        ("too_short", "staging_songs", "song_data", ["$['song_id']"]),
        ("no_paths", "elsewhere", "song_data", []),
        ("no_files", "staging_events", "nowhere", ["$['ts']"]),
    ]
    return [dict(zip(PATH_MAPS.columns, row)) for row in maps]
