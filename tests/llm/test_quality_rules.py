import re
from collections import Counter

from tracelens.llm import quality_rules

#: Made-up texts: repetition, symbols, odd white space and nothing at all.
TEXTS = [None, "", " \n\n\t", "a b c a b c", "a b c d a b c", "x " * 3000, "one # two $ three\n\nrow\nrow\n row\nrow",
         "THE!! END!! OF!! IT!!", "word joined é\x0bü " * 3, " ".join(f"w{i}" for i in range(120))]


def measured(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measurements_equal_brute_force(documents):
    rows = quality_rules.measure(documents(enumerate(TEXTS))).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert got == {i: measured(text) for i, text in enumerate(TEXTS)}


def test_policies_and_ablation_read_the_same_bits(documents):
    rows = quality_rules.ledger(documents(enumerate(TEXTS)))
    kept = {r.doc_id for r in rows.where(quality_rules.passes("base")).collect()}
    assert kept == {9}
    report = {r.rule: r for r in quality_rules.ablation(rows, "base").collect()}
    assert report["few_words"].failing == 8 and report["repeated_words"].failing_alone == 1
    assert report["few_words"].kept_without == len(TEXTS) - report["repeated_words"].failing


def test_no_python_in_the_plan(documents):
    plan = quality_rules.ledger(documents([(1, "a")]))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
