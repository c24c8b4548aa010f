"""Test that fact rows stay narrow during joins and retain their original values, using synthetic plays."""

import random

import pytest

from playmart.operators import codebook
from playmart.operators.frames import literal_rows
from playmart.schema import SONGPLAYS
from playmart.star.flat import with_attributes
from tests.support import assert_same_rows, count_bytes_shuffled, make_table_df


@pytest.mark.parametrize("max_texts", [0, 2, 100])
def test_codebook_round_trips_encoded_and_unencoded_strings(
    spark, monkeypatch, max_texts
):
    monkeypatch.setattr(codebook, "MAX_TEXTS", max_texts)
    strings = [None, "", "0", "1", "=", "=0", "é🎧", "long" * 100]
    df = literal_rows(
        spark,
        [(a, 7, c) for a in strings for c in strings],
        "a string, b int, c string",
    )
    encoder = codebook.Codebook.of(["a", "c"], df)
    assert_same_rows(encoder.restore(encoder.shorten(df)), df)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_long_strings_and_keys_are_not_shuffled_per_fact_row(spark):
    rng = random.Random(15)
    strings = [rng.randbytes(120).hex() for _ in range(300)]
    recordings = list(zip(strings, reversed(strings), strict=True))
    recordings += [
        (None, strings[0]),
        (strings[0], None),
        (None, None),
        ("unknown", "unknown"),
    ]
    plays = [
        {
            "user_id": i % 9,
            "song_id": song,
            "artist_id": artist,
            "user_agent": rng.choice(strings),
        }
        for i, (song, artist) in enumerate(rng.choices(recordings, k=20_000))
    ]
    fact_df = make_table_df(spark, SONGPLAYS, plays)
    indices = {key: i for i, key in enumerate(strings)}
    actual = []
    lookups = (
        literal_rows(
            spark, [(user, -user) for user in range(9)], "user_id bigint, user int"
        ),
        literal_rows(spark, indices.items(), "song_id string, song int"),
        literal_rows(spark, indices.items(), "artist_id string, artist int"),
    )
    shuffle_bytes = count_bytes_shuffled(
        spark, lambda: actual.extend(with_attributes(fact_df, *lookups).collect())
    )
    expected = [
        (*row, -row.user_id, indices.get(row.song_id), indices.get(row.artist_id))
        for row in fact_df.collect()
    ]
    assert_same_rows(actual, expected)
    assert shuffle_bytes < len(plays) * len(strings[0])
