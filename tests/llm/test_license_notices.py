import random

from tracelens.llm import license_notices


def scan(documents, texts):
    return {r.doc_id: r for r in license_notices.scan_notices(documents(enumerate(texts))).collect()}


def test_phrases_and_notices(documents):
    rows = scan(documents, [
        "x UNDER the-MIT license; under the mit license", None, "", "mit " * 5000,
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "This work is licensed under the GNU General Public License, version 3.",
        "general words about a public license of version 3 and the gnu",
        "Apache License Version 2 and CC BY-NC 4.0"])
    assert (rows[0].n_words, rows[0].n_base, rows[0].first_word, rows[0].last_word) == (9, 2, 1, 5)
    assert [rows[i].base_labels for i in range(8)] == ["mit", "", "", "", "", "", "", "apache-2,cc-by-nc"]
    assert [rows[i].labels for i in range(8)] == ["mit", "", "", "", "bsd", "gpl-3", "", "apache-2,cc-by-nc"]
    assert rows[1].first_word is None and all(0 <= r.score <= 1 for r in rows.values())


def test_every_notice_of_a_text_is_found(documents):
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted. "
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose. "
    gpl = "This work is licensed under the GNU General Public License, version 3. "
    changed = "This code is licensed by the GNU General Public License, version 3. "
    rows = scan(documents, [bsd + gpl, bsd + isc + "a few words " * 500 + gpl, changed])
    assert [rows[i].labels for i in range(3)] == ["bsd,gpl-3", "bsd,gpl-3,isc", "gpl-3"]


def test_gpl_headers_and_titles(documents):
    header = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
              "Public License as published by the Free Software Foundation, {} of the License, or (at your option) any later version.")
    rows = scan(documents, [header.format("", "either version 3"), header.format("", "either version 2"),
                            header.format("", "version 2"), "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007",
                            "GNU GENERAL PUBLIC LICENSE\n Version 2, June 1991", header.format("Lesser ", "either version 3"),
                            header.format("Affero ", "either version 3")])
    assert [rows[i].labels for i in range(7)] == ["gpl-3", "gpl-2", "gpl-2", "gpl-3", "gpl-2", "lgpl", "agpl-3"]


def test_labels_equal_a_comparison_at_every_start(documents):
    rng = random.Random(7)
    texts = []
    for notice in license_notices.NOTICES * 6:
        words = notice.opening.split()
        for _ in range(rng.randint(0, len(words) // 3 + 1)):  # some changes are too many
            words[rng.randrange(len(words))] = rng.choice(["the", "license", "software", "other"])
        ahead = rng.choices(["the", "software", "license", "of", "x"], k=rng.randint(0, 6))
        texts.append(" ".join([*ahead, *words[rng.randint(0, 2):], notice.key_phrase]))

    def labels(text):
        found = text.split()
        for notice in license_notices.NOTICES:
            opening = notice.opening.split()
            most = max(sum(0 <= start + i < len(found) and found[start + i] == word for i, word in enumerate(opening))
                       for start in range(-len(opening), len(found)))
            if f" {notice.key_phrase} " in f" {text} " and most >= license_notices.AGREEING * len(opening):
                yield notice.label
        yield from (label for phrase, label in license_notices.PHRASES.items() if f" {phrase} " in f" {text} ")

    rows = scan(documents, texts)
    expected = [",".join(sorted(set(labels(text)))) for text in texts]
    assert [rows[i].labels for i in range(len(texts))] == expected and "" in expected


def test_rare_words_are_indexed():
    notice = license_notices.Notice("x", "a b c d e f g h", "a b")
    assert license_notices.indexed_places(notice, dict(zip("abcdefgh", [9, 9, 9, 1, 9, 2, 0, 3]))) == [6, 3, 5, 7]


def test_empty_table(documents):
    assert license_notices.scan_notices(documents([(1, "a")]).limit(0)).count() == 0
