"""Finding licence notices in texts.

Plain phrases are found wherever their words stand together. Beyond them, notices are found by a
positional index of their rarest words. A place of such a word in a text says where the notice would
start; where two of them agree on a start, the notice is laid over the text and compared word by word, and
its key phrase has to be in the text. A notice has so many words in the index that two of them stand in
every text that agrees well enough: the index saves comparisons and loses no notice.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What stands between words: ASCII characters that are neither digits nor letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that name a licence by themselves.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


class Notice(NamedTuple):
    """A licence's label, the usual opening of its notice, and the phrase it can't do without."""

    label: str
    opening: str
    key_phrase: str


#: Openings of common licence notices, and titles of the GPL, lower-cased and without punctuation.
NOTICES = [
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "permission is hereby granted free of charge"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    Notice("gpl-3", "gnu general public license version 3", "gnu general public license version 3"),
    Notice("gpl-3", "under the terms of the gnu general public license as published by the free software foundation "
           "either version 3 of the license",
           "gnu general public license as published by the free software foundation either version 3"),
    Notice("gpl-2", "gnu general public license version 2", "gnu general public license version 2"),
    Notice("gpl-2", "under the terms of the gnu general public license as published by the free software foundation "
           "either version 2 of the license",
           "gnu general public license as published by the free software foundation either version 2"),
    Notice("gpl-2", "under the terms of the gnu general public license as published by the free software foundation "
           "version 2 of the license",
           "gnu general public license as published by the free software foundation version 2"),
    Notice("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    Notice("agpl-3", "licensed under the gnu affero general public license version 3",
           "gnu affero general public license"),
    Notice("agpl-3", "under the terms of the gnu affero general public license as published by the free software "
           "foundation either version 3 of the license", "gnu affero general public license as published by"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose",
           "permission to use copy modify and or distribute this software"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("cc-by", "licensed under a creative commons attribution 4 0 international license",
           "creative commons attribution 4 0"),
    Notice("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license",
           "creative commons attribution noncommercial 4 0"),
    Notice("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license",
           "creative commons attribution sharealike 4 0"),
    Notice("cc0", "has waived all copyright and related or neighboring rights to this work",
           "all copyright and related or neighboring rights"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           "free and unencumbered software"),
    Notice("zlib", "this software is provided as is without any express or implied warranty in no event will the authors "
           "be held liable for any damages arising from the use of this software",
           "in no event will the authors be held liable"),
    Notice("bsl-1", "distributed under the boost software license version 1 0", "boost software license"),
    Notice("epl-2", "made available under the terms of the eclipse public license 2 0", "eclipse public license"),
]
#: The share of a notice's words that must agree.
AGREEING = 0.75
#: Words of the index that must agree on where a notice starts before it is compared.
VOTES = 2


def notice_words(text: Column) -> Column:
    """Words of ``text`` with A-Z lower-cased: digits, letters and everything beyond ASCII."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN), "")


def _stands(found: Column, parts: list[str], at: Column) -> Column:
    """Whether the words ``parts`` stand in the array from position ``at`` on."""
    agree = F.lit(True)
    for offset, word in enumerate(parts):
        agree = agree & F.coalesce(F.get(found, at + offset) == word, F.lit(False))
    return agree


def _if_present(holds: Column, positions: Column) -> Column:
    return F.when(holds, positions).otherwise(F.array().cast("array<int>"))


def phrase_places(found: Column, joined: Column, phrase: str) -> Column:
    """Where the phrase's words stand one after another, counted from 0; ``joined`` is the words between blanks."""
    every = F.transform(found, lambda _, i: i)
    return _if_present(joined.contains(f" {phrase} "),
                      F.filter(every, lambda at: _stands(found, phrase.split(), at)))


def word_spread(words: DataFrame, notices: list[Notice]) -> dict[str, int]:
    """In how many rows of ``words`` each word of the notices stands."""
    asked = sorted({word for notice in notices for word in notice.opening.split()})
    held = words.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, asked)))).alias("word"))
    return {**dict.fromkeys(asked, 0), **{row["word"]: row["count"] for row in held.groupBy("word").count().collect()}}


def indexed_places(notice: Notice, spread: dict[str, int]) -> list[int]:
    """Places of the notice's rarest words by ``spread``, VOTES more than may differ."""
    opening = notice.opening.split()
    differing = len(opening) - math.ceil(AGREEING * len(opening))
    return sorted(range(len(opening)), key=lambda at: (spread[opening[at]], opening[at], at))[:differing + VOTES]


def notice_agreement(found: Column, joined: Column, notice: Notice, places: list[int]) -> Column:
    """The largest share of a notice's words that a text has in place; 0 if its key phrase is not there.

    ``places`` are the words of the notice in the index. Shares below AGREEING may come out smaller.
    """
    opening = notice.opening.split()
    postings: dict[str, list[int]] = {}
    for place in places:
        postings.setdefault(opening[place], []).append(place)
    entries = F.create_map(*[part for word, own in postings.items() for part in (F.lit(word), F.array(*map(F.lit, own)))])
    hits = F.filter(F.transform(found, lambda word, i: F.struct(i.alias("at"), F.try_element_at(entries, word).alias("places"))),
                    lambda hit: hit["places"].isNotNull())
    starts = F.sort_array(F.flatten(F.transform(
        hits, lambda hit: F.transform(hit["places"], lambda place: hit["at"] - place))))

    def agreed(sorted_starts: Column) -> Column:
        return F.array_distinct(F.filter(
            sorted_starts, lambda start, i: F.coalesce(F.get(sorted_starts, i + (VOTES - 1)) == start, F.lit(False))))

    def share(start: Column) -> Column:
        same = F.filter(F.array(*map(F.lit, opening)), lambda word, offset: F.get(found, start + offset) == word)
        return F.size(same) / len(opening)

    # a one-element array holds the sorted starts, so that they are worked out once and not for every start
    candidates = F.flatten(F.transform(F.array(starts), agreed))
    best = F.coalesce(F.array_max(F.transform(candidates, share)), F.lit(0.0))
    return F.when(joined.contains(f" {notice.key_phrase} "), best).otherwise(F.lit(0.0))


def scan_notices(docs: DataFrame, *, key: str = "doc_id", text: str = "text", phrases: dict[str, str] | None = None,
                 notices: list[Notice] | None = None) -> DataFrame:
    """Licence findings for every row of ``docs``.

    Returns the key, ``n_words``, ``n_base`` (places of all phrases), ``first_word`` and ``last_word``
    (their smallest and largest start, else null), ``base_labels`` and ``labels`` (distinct, sorted,
    comma-joined; the latter with those of notices), and ``score``: 1 for a phrase, otherwise the best
    notice's share of agreeing words. Null texts have no words.
    """
    phrases, notices = PHRASES if phrases is None else phrases, NOTICES if notices is None else notices
    texts = docs.select(F.col(key).alias("key"), notice_words(F.col(text).cast("string")).alias("words"))
    spread = word_spread(texts, notices)
    found, joined = F.col("words"), F.col("joined")
    read = texts.select("key", "words", F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")).alias("joined"))
    seen = read.select(
        "key", F.size("words").cast("long").alias("n_words"),
        F.array(*[F.struct(F.lit(label).alias("label"), phrase_places(found, joined, phrase).alias("places"))
                  for phrase, label in phrases.items()]).alias("phrases"),
        F.array(*[F.struct(F.lit(notice.label).alias("label"),
                           notice_agreement(found, joined, notice, indexed_places(notice, spread)).alias("share"))
                  for notice in notices]).alias("notices"))
    places = F.flatten("phrases.places")
    base = F.transform(F.filter("phrases", lambda x: F.size(x["places"]) > 0), lambda x: x["label"])
    more = F.transform(F.filter("notices", lambda x: x["share"] >= AGREEING), lambda x: x["label"])

    def listed(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return seen.select(
        F.col("key").alias(key), "n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        listed(base).alias("base_labels"), listed(F.concat(base, more)).alias("labels"),
        F.when(F.size(places) > 0, F.lit(1.0)).otherwise(F.array_max("notices.share")).alias("score"))


def license_notices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_notices(read_table(spark, folder, "documents"))
