"""Fuzzy matching finds every title within edit distance 1, at a cost linear in text size. All titles are synthetic."""

from itertools import product
from random import Random

from tests.support import rows
from tests.support.compare import assert_same_rows
from tests.support.sessions import settings
from tests.support.shuffles import measure_shuffle_bytes
from tunehouse.quality.matching import find_fuzzy_matches


def test_long_titles_are_not_shuffled_once_per_character(spark):
    titles = [Random(seed).randbytes(120).hex() for seed in range(300)]
    matches = []
    songs_df = rows.songs(
        spark, *[rows.song(song_id=title[:8], title=title) for title in titles]
    )
    events_df = rows.events(spark, *[rows.event(song=title[:-1]) for title in titles])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_bytes = measure_shuffle_bytes(
            spark,
            lambda: matches.extend(find_fuzzy_matches(events_df, songs_df).collect()),
        )
    assert {row.song: row.song_id for row in matches} == {
        title[:-1]: title[:8] for title in titles
    }
    assert shuffle_bytes < 25 * sum(map(len, titles))


def test_fuzzy_matches_equal_brute_force_for_single_titles_and_shared_affixes(spark):
    words = [
        "".join(letters) for size in range(7) for letters in product("a🎵", repeat=size)
    ]
    title_templates = ["the long saga {}", "{} of the long saga"]
    song_keys = [(f"solo {word}!", word) for word in words[:40]]
    song_keys += [
        ("bard", template.format(word))
        for template in title_templates
        for word in words[1::2]
    ]
    event_keys = [
        (f"solo {artist_word}!", word) for artist_word in words[:40] for word in words
    ]
    event_keys += [
        ("bard", template.format(word))
        for template in title_templates
        for word in words[1:]
    ]
    songs_df = rows.songs(
        spark,
        *[
            rows.song(artist_name=artist, title=title, song_id=title)
            for artist, title in song_keys
        ],
    )
    events_df = rows.events(
        spark,
        *[
            rows.event(artist=artist, song=title, length="199")
            for artist, title in event_keys
        ],
    )
    expected_df = spark.sql(
        """
        SELECT artist, song, min_by(song_id, (levenshtein(song, title), song_id)), min(levenshtein(song, title))
        FROM {events} LEFT JOIN {songs} ON artist = artist_name AND levenshtein(song, title) <= 1
        GROUP BY artist, song
        """,
        events=events_df,
        songs=songs_df,
    )
    assert_same_rows(
        find_fuzzy_matches(events_df, songs_df).select(
            "artist", "song", "song_id", "title_edits"
        ),
        expected_df,
    )
