"""Surrogates keep type, format, gender and script, stay distinct and consistent. All values are made up."""

from __future__ import annotations

import re

from riskfold.llm import surrogates

KEY = b"made-up key for tests"
# Invented people, addresses, numbers and tokens.
TEXTS = [
    "Mail jo.doe12@mail.example.com or call +1 (482) 555-7163.",
    "Call 1 482 555 7163! Card 4111 1111 1111 1111, host 10.20.30.40.",
    "Mrs. Jane Miller met Mr Tom Miller. г-жа Нина Петрова!",
    'token = "2c8ba23e1529b2de52654cb5a51fb5655bd4ec6f" and JO.DOE12@MAIL.EXAMPLE.COM',
    "No data: version 1.2.3, 2024, 12 apples.", "", None,
]


def run(spark, texts, key=KEY):
    rows = surrogates.pseudonymize(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), key).collect()
    return [r.text for r in sorted(rows, key=lambda r: r.doc_id)], rows


def test_types_formats_and_coreference(spark):
    found, rows = run(spark, TEXTS)
    assert found[4:] == TEXTS[4:]
    joined = "\n".join(found[:4])
    for value in ("doe12", "555-7163", "555 7163", "1111 1111", "10.20.30.40", "Jane", "Miller", "Петрова", "2c8ba23e", "DOE12"):
        assert value not in joined
    first = re.search(r"\+\d \(\d{3}\) \d{3}-\d{4}", found[0])[0]
    second = re.search(r"Call (\d \d{3} \d{3} \d{4})!", found[1])[1]
    assert re.sub(r"\D", "", first) == re.sub(r"\D", "", second)
    card = re.search(r"Card ((?:\d{4} ?){4})", found[1])[1].replace(" ", "")
    assert surrogates._checksum(card[:-1]) == -int(card[-1]) % 10
    woman, man, other = re.match(r"Mrs\. (\w+) \w+ met Mr (\w+) \w+\. г-жа (\w+) \w+!", found[2]).groups()
    assert woman in surrogates.NAMES["latin", "f"] and man in surrogates.NAMES["latin", "m"] and other in surrogates.NAMES["cyrillic", "f"]
    address = re.search(r"\S+@\S+", found[0])[0]
    assert address.upper() in found[3] and re.search(r'"[0-9a-f]{40}"', found[3])
    assert run(spark, TEXTS)[0] == found != run(spark, TEXTS, b"another")[0]


def test_keys_of_every_prefix():
    # Made-up keys that open nothing.
    for prefix, rest in (("sk", "-abcdEFGHijklMNOP1234qrst"), ("sk", "_live_abcdefghijKLMNOP12"), ("pk", "_test_abcdefghijKLMNOP12"), ("ghp", "_abcdefghijKLMNOPqrst12"), ("AKIA", "ABCDEFGHIJKL12MN")):
        new, counts = surrogates.replace(f'key = "{prefix}{rest}"', KEY, {})
        assert counts == {"secret": 1} and rest not in new
        assert re.fullmatch(rf'key = "{prefix}[\w-]{{{len(rest)}}}"', new)
    assert surrogates.replace("sk-learn-without-any-number 1", KEY, {})[1] == {}


def test_whole_names_and_later_mentions(spark):
    # Invented people.
    texts = ["Mr Juan Carlos Pérez met Mr Smith-Jones, Dr O'Neill, Prof. Dr. J. R. Weber and Frau Anna von der Heide. Pérez left; O'Neill's car and Juan stayed.",
             "Mr John Smith came. Mr Smith spoke.\nThen John Smith and SMITH left. The smithy is old.", "Mr James Smith and Mr Peter Smith"] + [f"Mr {a}{b}o Smith" for a in "BCDFG" for b in "aeiou"]
    found, rows = run(spark, texts)
    for name in ("Juan", "Carlos", "Pérez", "Smith", "Jones", "Neill", "J. R.", "Weber", "Anna", "Heide", "John", "SMITH"):
        assert name not in "\n".join(found)
    last, car, first = re.search(r"(\w+) left; (\w+)'s car and ([\w-]+) stayed", found[0]).groups()
    assert re.match(rf"Mr {first} \w+ {last} met Mr \w+-\w+, Dr {car}, Prof\. Dr\. [A-Z]\. [A-Z]\. \w+ and Frau \w+ von der \w+\.", found[0])
    first, last = re.match(r"Mr ([\w-]+) (\w+) came", found[1]).groups()
    assert found[1] == f"Mr {first} {last} came. Mr {last} spoke.\nThen {first} {last} and {last.upper()} left. The smithy is old."
    people = re.findall(r"Mr ([\w-]+ \w+)", "\n".join([found[1].split(".")[0], *found[2:]]))
    assert len(set(people)) == len(people) == 28 and {p.split()[1] for p in people} == {last}


def test_more_values_than_short_surrogates(monkeypatch):
    monkeypatch.setitem(surrogates.SYLLABLES, "latin", ["ba", "da"] * 8)  # 16 surnames and 32 addresses at the first attempt
    for kind, form in (("surname", "name{}"), ("email", "{}@mail.example"), ("given", "m {} smith")):
        taken = set()
        for i in range(300):
            value = form.format("".join("abcdefghij"[int(d)] for d in str(i)))  # invented
            made = next((m for a in range(12) if (m := surrogates.surrogate(kind, value, KEY, a)) not in taken), None)
            assert made
            taken.add(made)


def test_surrogates_never_meet_real_values_or_each_other(spark):
    numbers = [str(i) for i in range(1_000_000_000, 1_000_000_040)]
    taken = [surrogates.surrogate("number", n, KEY) for n in numbers[:5]]  # these surrogates are real numbers here
    found, _ = run(spark, numbers + taken)
    assert len({*found, *numbers, *taken}) == 2 * len(found)


def test_empty_table(spark):
    assert run(spark, [None])[0] == [None]
    assert surrogates.pseudonymize(spark.createDataFrame([], "doc_id long, text string"), KEY).count() == 0


def test_searching_by_line_finds_what_a_search_of_the_whole_text_finds():
    text = "\n".join([*filter(None, TEXTS), "plain words", "", "\r", "Prof. Weber", "10.1.2.3", "x@y.example"])
    assert [m[0] for m in surrogates.mentions(text)] == [m[0] for m in surrogates.PATTERN.finditer(text)]


def test_dates_decimals_book_numbers_and_counts_stay():
    for text in ("Log 2024-01-10 12:30:45", "On 01.10.2024 12:30 or 20240110123045", "3.14159265358", "ISBN 978-3-16-148410-0, ISBN 0306406152, 9783161484100",
                 "population 1 234 567 890 or 1,234,567,890", "Mr President spoke. The President left."):
        assert surrogates.replace(text, KEY, {}) == (text, {})


def test_numbers_of_several_shapes():
    # Invented numbers.
    numbers = ["+49 30 1234567", "030 1234567", "06 12 34 56 78", "(482) 555-7163", "482-555-7163", "138 1234 5678", "4111-1111-1111-1111", "3782 822463 10005"]
    for number in numbers:
        new, counts = surrogates.replace(f"Reach me: {number}.", KEY, {})
        assert counts == {"number": 1} and number not in new
        assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"Reach me: {number}.")


def test_people_without_a_title():
    # Invented people.
    new, counts = surrogates.replace("My name is John Smith. Later Emma K. Wilson met Smith. My name is Zorblax.", KEY, {})
    assert counts == {"person": 4} and not re.search("John|Smith|Emma|Wilson|Zorblax", new)
    assert re.match(r"My name is ([\w-]+) (\w+)\. Later [\w-]+ [A-Z]\. \w+ met \2\. My name is ", new)


def test_long_texts_repeated_rows_and_clashing_names(spark):
    line = "Mail jo.doe12@mail.example.com now. "  # invented
    rows = [(1, line * 50_000, "a", 1), (1, line * 50_000, "a", 1), (2, line, "b", 2)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, body string, moved int")
    found = surrogates.pseudonymize(documents, KEY).orderBy("doc_id").collect()
    assert found[0] == found[1] and found[0].text == found[2].text * 50_000 and "jo.doe12" not in found[2].text
