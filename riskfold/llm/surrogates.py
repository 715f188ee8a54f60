"""Personal data replaced by surrogates that keep type, format, script and gender.

Every detected value has one surrogate in the whole corpus, made from a secret key, so mentions of
one person or account still belong together. Numbers and secrets keep their length, punctuation and
case; names keep gender and script. Two values could get the same surrogate by chance, or a
surrogate could be another real value. Such values are found among the distinct values of the corpus
and moved on to their next surrogate until all are distinct.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.words import pieces
from riskfold.session import ensure_checkpoint_dir

#: First names by script and gender, and name endings by script, from which surrogate names are made.
NAMES = {
    ("latin", "f"): "Alice Clara Emma Greta Julia Laura Maria Nora Paula Sofia Teresa Vera".split(),
    ("latin", "m"): "Adam Bruno David Emil Felix Hugo Jonas Lucas Martin Oscar Paul Victor".split(),
    ("latin", "n"): "Alex Andrea Charlie Dominique Jordan Kim Robin Sam Sascha Taylor".split(),
    ("cyrillic", "f"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга".split(),
    ("cyrillic", "m"): "Антон Борис Виктор Иван Максим Олег Павел Юрий".split(),
    ("cyrillic", "n"): "Саша Женя Валя".split(),
}
SYLLABLES = {"latin": "ba da fen gor hal ker lan mar nel por ras sim tor vel win zan".split(),
             "cyrillic": "ба вел гор дан зор кам лен мар нов пет ром сав тор фил".split()}
_INITIALS = {"latin": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "cyrillic": "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ"}
#: Given names that tell a person when a last name follows. Names that are also common words or places are left out.
GIVEN = {
    "f": """Alice Amanda Amy Andrea Angela Anna Anne Barbara Carla Carmen Carol Catherine Christina Christine Claudia Cynthia Deborah Diana
        Donna Elena Elizabeth Emily Emma Eva Fatima Hannah Heather Helen Ingrid Isabel Jane Janet Jennifer Jessica Joan Julia Julie Karen
        Katherine Kathleen Laura Linda Lisa Lucia Margaret Maria Marie Martha Mary Megan Michelle Monika Nancy Natalie Nicole Olga Pamela
        Patricia Rachel Rebecca Ruth Sabine Samantha Sandra Sara Sarah Sharon Sofia Sophie Stephanie Susan Teresa Ursula""".split(),
    "m": """Ahmed Alexander Andreas Andrew Anthony Antonio Benjamin Brian Carlos Charles Christopher Daniel David Dennis Donald Edward Eric
        Fernando François Gary George Giovanni Giuseppe Gregory Hans Henry Jacob James Jason Javier Jean Jeffrey Jerry John Jonathan José
        Joseph Joshua Juan Jürgen Kenneth Kevin Klaus Larry Luis Manuel Matthew Michael Miguel Mohammed Nicholas Patrick Paul Pedro Peter
        Philip Pierre Raymond Richard Robert Ronald Ryan Scott Stefan Stephen Steven Thomas Timothy Walter William Wolfgang""".split(),
}
FEMALE = frozenset("mrs ms miss mme madame mlle frau sra señora señorita signora г-жа госпожа".split()) | {n.lower() for k, v in NAMES.items() if k[1] == "f" for n in v} | {n.lower() for n in GIVEN["f"]}
MALE = frozenset("mr sir monsieur herr sr señor signor г-н господин".split()) | {n.lower() for k, v in NAMES.items() if k[1] == "m" for n in v} | {n.lower() for n in GIVEN["m"]}

_TITLE = r"(?:Mrs?|Ms|Miss|Sir|Dr|Prof|Mme|Mlle|Madame|Monsieur|Frau|Herr|Sra?|Señora?|Señorita|Signora?|г-жа|г-н|Госпожа|Господин)"
#: Offices by which people are addressed instead of a name, or before it.
_OFFICE = "(?:President|Chairman|Chairwoman|Speaker|Minister|Secretary|Ambassador|Senator|Governor|Chancellor|Mayor|Justice)"
_TITLES = rf"{_TITLE}(?:\.? (?:{_TITLE}|{_OFFICE}))*\.? "
_LEAD = re.compile(rf"(?:{_TITLES})?")
#: Small words inside names, which stay, and words that begin a sentence after a name.
PARTICLES = frozenset("van von der den de del della da di du dos das la le bin ibn al ter ten zu y e".split())
_NO_NAMES = "The|This|That|He|She|It|They|We|You|And|But|In|On|At|Der|Die|Das|Er|Sie|Es|Und|El|Los|Ella|Le|Les|Il|Elle|Et|Он|Она|Это|Но"
_UPPER = r"[^\W\d_a-zß-öø-ÿа-џ]"
_NAME = rf"(?!(?:{_NO_NAMES}|{_TITLE}|{_OFFICE})\b){_UPPER}(?:[^\W\d_]|['’](?={_UPPER})|-(?=[^\W\d_]))+"
_NAME = rf"(?:{_UPPER}\. ?|{_UPPER} |(?:{'|'.join(sorted(PARTICLES))}) )*{_NAME}"
_KNOWN = rf"\b(?:{'|'.join(GIVEN['f'] + GIVEN['m'])})(?= {_UPPER})"
#: A name after these words has no title and may be any.
_INTRODUCTION = r"(?:(?<=[Mm]y name is )|(?<=[Ii]ch heiße )|(?<=[Mm]e llamo )|(?<=[Jj]e m'appelle )|(?<=[Мм]еня зовут ))"
#: Telephone, card and account numbers by their groups of digits. Dates, decimals, book numbers and
#: counts in groups of three have other groups.
_DATE = r"\d{1,2}[./-]\d{1,2}[./-]\d{2,4}(?!\d)|(?:19|20)\d\d(?:0[1-9]|1[0-2])(?:[0-2]\d|3[01])(?:\d{4}|\d{6})(?!\d)"
_NUMBER = (
    r"\+ ?\(?\d(?:[ ().-]{0,2}\d){7,14}"  # with a country code
    r"|(?:\d{1,3}[ .-])?\(\d{2,5}\)(?:[ .-]?\d){6,9}"  # with an area code in brackets
    r"|(?:\d{1,3}[ .-])?\d{3}[ .-]\d{3,4}[ .-]\d{4}"
    r"|0\d{1,4}(?:[ /.-]{0,2}\d){6,9}"
    r"|\d{4}(?:[ -]\d{4}){2}[ -]\d{1,4}(?:[ -]\d{1,3})?|\d{4}[ -]\d{6}[ -]\d{4,5}"  # cards
    r"|(?!97[89]\d{10}(?!\d))\d{10,19}")
#: Kinds of values, tried in this order at every place of a text.
PATTERN = re.compile(
    r"(?P<email>[\w.+%-]+@[\w-]+(?:\.[\w-]+)+)"
    r"|(?P<ip>(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d))"
    r"|(?P<secret>(?<![\w])(?:(?=[a-f]*\d)[0-9a-f]{32,}|(?=[A-F]*\d)[0-9A-F]{32,}|(?:sk|pk|ghp|AKIA)(?=[A-Za-z_-]*\d)[-_]?[A-Za-z0-9_-]{16,})(?![\w]))"
    r"|(?P<iban>(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w))"
    rf"|(?P<number>(?<!\w)(?<!\d[.,:/-])(?<!ISBN )(?<!ISBN:)(?<!ISBN: )(?!{_DATE})(?:{_NUMBER})(?!\w|[.,:-]\d))"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))"
    rf"|(?P<person>(?:\b{_TITLES}{_NAME}|{_KNOWN}(?: {_UPPER}\.)? {_NAME}|{_INTRODUCTION}{_NAME})(?: {_NAME})*)")
#: What tells the type of a secret.
_PREFIX = re.compile(r"(?:sk|pk|ghp|AKIA)?")
#: Every value has a digit or an @, or is a name after a title, a given name or an introduction.
_HINTS = re.compile(r"[@\d]"), re.compile(rf"{_TITLE}\.? "), re.compile("name is |heiße |llamo |appelle |зовут ")
_TWO_NAMES = re.compile(rf"[A-Z][^\W\d_]+ {_UPPER}")
_KNOWN_NAME = re.compile(_KNOWN)


def may_hold_values(line: str) -> bool:
    """Whether to search a line at all. This is quick, and most lines have nothing to find."""
    return any(hint.search(line) for hint in _HINTS) or bool(_TWO_NAMES.search(line) and _KNOWN_NAME.search(line))


def mentions(text: str) -> Iterator[re.Match]:
    """Everything detected in a text, in order. No value crosses a line break."""
    for line in text.split("\n"):
        if may_hold_values(line):
            yield from PATTERN.finditer(line)


def canonical(kind: str, value: str) -> str:
    """What all spellings of one value have in common."""
    if kind == "number":
        return re.sub(r"\D", "", value)
    if kind in ("given", "surname"):
        return value.lower()
    return re.sub(r"\s", "", value).lower()


def _split_name(names: str) -> tuple[list[str], list[int], bool]:
    """Words and what stands between them, the places of full names, and whether the first is a given name."""
    words = re.split(r"([ .-]+)", names)
    full = [i for i, word in enumerate(words) if len(word) > 1 and word[0].isalpha() and word not in PARTICLES]
    return words, full, any(" " in word for word in words[full[0] : full[-1]])


class People:
    """The people that a document names in full or with a title, to know them again by any part of it.

    Each word of a name has a surrogate of its own, so all forms of a name still belong together. A
    given name's value holds the gender and the last name too: namesakes stay apart.
    """

    def __init__(self, mentions: list[str]):
        self.given: dict[tuple[str, str], str] = {}  # gender by given and last name
        self.last: dict[str, str] = {}  # last name by given name
        self.surnames: set[str] = set()
        spellings: set[str] = set()
        single = []
        for mention in mentions:
            title = _LEAD.match(mention)[0]
            words, full, has_given = _split_name(mention[len(title) :])
            names = [words[i].lower() for i in full]
            spellings.update(form for i in full for form in (words[i], words[i].upper(), words[i].capitalize()))
            if not has_given:
                single += names
                continue
            known = {*re.findall(r"[\w-]+", title.lower()), names[0]}
            gender = "f" if known & FEMALE else "m" if known & MALE else "n"
            if self.given.get((names[0], names[-1]), "n") == "n":
                self.given[names[0], names[-1]] = gender
            self.last.setdefault(names[0], names[-1])
            self.surnames.update(names[1:])
        self.surnames.update(name for name in single if name not in self.last)
        some = "|".join(map(re.escape, sorted(spellings, key=lambda x: (-len(x), x))))
        #: Mentions without a title.
        self.bare = re.compile(rf"(?<!\w)(?:{some})(?:[ -](?:{some}))*(?!\w)") if some else None

    def parts(self, names: str) -> Iterator[tuple[str, str, str]]:
        """Every word of a name with its kind and value. What stays as it is has no kind."""
        words, full, _ = _split_name(names)
        last = words[full[-1]].lower()
        for i, word in enumerate(words):
            name = word.lower()
            if i not in full:
                yield word, "initial" if len(word) == 1 and word.isalpha() and word not in PARTICLES else "", last
            elif i == full[0] != full[-1] and (name, last) in self.given:
                yield word, "given", f"{self.given[name, last]} {name} {last}"
            elif name in self.surnames:
                yield word, "surname", name
            else:
                yield word, "given", f"{self.given[name, self.last[name]]} {name} {self.last[name]}"

    def surrogate(self, names: str, key: bytes, attempts: dict[tuple[str, str], int]) -> str:
        made = []
        for word, kind, value in self.parts(names):
            if kind == "initial":
                letters = _INITIALS["cyrillic" if re.search("[А-Яа-яЁё]", word) else "latin"]
                at = letters.find(word.upper()) + 1 + next(_stream(key, kind, value)) % (len(letters) - 1)
                made.append(letters[at % len(letters)])
            elif kind:
                new = surrogate(kind, value, key, attempts.get((kind, value), 0))
                made.append(new.upper() if word.isupper() else new)
            else:
                made.append(word)
        return "".join(made)


def values(text: str) -> Iterator[tuple[str, str, str]]:
    """Kind, canonical value and spelling of everything in a text that gets a surrogate of its own."""
    found = list(mentions(text))
    people = People([m[0] for m in found if m.lastgroup == "person"])
    for m in found:
        if m.lastgroup == "person":
            yield from ((kind, value, value) for _, kind, value in people.parts(_LEAD.sub("", m[0], count=1)) if kind in ("given", "surname"))
        else:
            yield m.lastgroup, canonical(m.lastgroup, m[0]), m[0]


def _stream(key: bytes, *parts: object) -> Iterator[int]:
    """Endless bytes that depend on the key and the parts."""
    block = 0
    while True:
        yield from hmac.digest(key, "\x1f".join(map(str, (*parts, block))).encode(), hashlib.sha256)
        block += 1


def _checksum(digits: str) -> int:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1], 1)) % 10


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """The replacement of one mention. Mentions with one canonical form differ only in format.

    Names and addresses grow with each attempt, so there are always enough of them.
    """
    same = canonical(kind, value)
    stream = _stream(key, kind, same, attempt)
    script = "cyrillic" if re.search("[а-яё]", same) else "latin"
    if kind == "given":
        first = [name for name in NAMES[script, same[0]] if name.lower() != same.split(" ")[1]]
        return "-".join(first[next(stream) % len(first)] for _ in range(1 + attempt))
    if kind == "surname":
        return "".join(SYLLABLES[script][next(stream) % len(SYLLABLES[script])] for _ in range(4 + attempt)).capitalize()
    if kind == "ip":
        return ".".join(str(1 + next(stream) % 254) for _ in range(4))
    if kind == "email":
        local, domain = value.rsplit("@", 1)
        made = "".join(SYLLABLES[script][next(stream) % len(SYLLABLES[script])] for _ in range(5 + attempt))
        places = _stream(key, "domain", domain.lower())
        host = "".join(SYLLABLES["latin"][next(places) % 16] for _ in range(3))
        made = f"{made}{re.sub('[^0-9]', '', local) and next(stream) % 90 + 10}@{host}.example"
        return made.upper() if value.isupper() else made
    out = []
    kept = 2 if kind == "iban" else len(_PREFIX.match(value)[0]) if kind == "secret" else 0
    for at, c in enumerate(value):
        if at < kept:
            out.append(c)
        elif c.isdigit():
            out.append(str(next(stream) % 10))
        elif c.isascii() and c.isalpha() and kind in ("secret", "iban"):
            letter = "abcdef"[next(stream) % 6]
            out.append(letter.upper() if c.isupper() else letter)
        else:
            out.append(c)
    if kind == "number" and len(same) > 12 and _checksum(same[:-1]) == -int(same[-1]) % 10:
        # A card number with a valid check digit gets a surrogate with one.
        last = max(i for i, c in enumerate(out) if c.isdigit())
        out[last] = str(-_checksum("".join(c for c in out[:last] if c.isdigit())) % 10)
    return "".join(out)


def replace(text: str, key: bytes, attempts: dict[tuple[str, str], int]) -> tuple[str, dict[str, int]]:
    """The text with surrogates, and the number of replaced mentions by kind."""
    counts: dict[str, int] = {}
    lines = [(line, list(PATTERN.finditer(line)) if may_hold_values(line) else []) for line in text.split("\n")]
    people = People([m[0] for _, found in lines for m in found if m.lastgroup == "person"])

    def count(kind: str) -> None:
        counts[kind] = counts.get(kind, 0) + 1

    def put(found: re.Match) -> str:
        count("person")
        return people.surrogate(found[0], key, attempts)

    def between(part: str) -> str:
        return people.bare.sub(put, part) if people.bare else part

    out = []
    for line, found in lines:
        at, new = 0, []
        for m in found:
            new.append(between(line[at : m.start()]))
            kind, at = m.lastgroup, m.end()
            count(kind)
            if kind == "person":
                title = _LEAD.match(m[0])[0]
                new += [title, people.surrogate(m[0][len(title) :], key, attempts)]
            else:
                new.append(surrogate(kind, m[0], key, attempts.get((kind, canonical(kind, m[0])), 0)))
        out.append("".join([*new, between(line[at:])]))
    return "\n".join(out), counts


def distinct_values(documents: DataFrame, *, text_column: str = "text") -> DataFrame:
    """``kind`` and ``value`` (canonical) of everything detected, with one mention as ``sample``."""
    texts = documents.select(F.lit(0).alias("unused"), F.col(text_column).alias("text")).where("text is not null")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                rows: dict[tuple, str] = {}
                for text in part.column(1).to_pylist():
                    for kind, value, sample in values(text):
                        rows[kind, value] = min(sample, rows.get((kind, value), sample))
                columns = [[k for k, _ in rows], [v for _, v in rows], list(rows.values())]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["kind", "value", "sample"])

    return texts.mapInArrow(find, "kind string, value string, sample string").groupBy("kind", "value").agg(F.min("sample").alias("sample"))


def _identity(kind: str, value: str, made: str) -> str:
    """What no other value may have: the canonical surrogate, for a given name among people of one last name."""
    if kind == "given":
        gender, _, last = value.split(" ")
        made = f"{gender} {made} {last}"
    return canonical(kind, made)


def resolve_collisions(values: DataFrame, key: bytes) -> DataFrame:
    """``kind``, ``value`` and ``attempt`` of the values that can't have their first surrogate.

    In each round the values whose surrogate is taken, by a smaller value or by a real one, move on.
    """
    ensure_checkpoint_dir(values.sparkSession)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [_identity(k, s, surrogate(k, s, key, a)) for k, s, a in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3)))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(made, pa.string())], ["kind", "value", "sample", "attempt", "made"])

    state = values.select("kind", "value", "sample", F.lit(0).alias("attempt"))
    while True:
        state = state.select("kind", "value", "sample", "attempt").mapInArrow(name, "kind string, value string, sample string, attempt int, made string").checkpoint()
        owners = state.groupBy("kind", "made").agg(F.min(F.struct("attempt", "value")).alias("owner"), F.count("*").alias("n")).where("n > 1").select("kind", "made", F.col("owner.value").alias("owner"))
        real = state.select("kind", F.col("value").alias("made"), F.lit(True).alias("is_real"))
        marked = (state.join(owners, ["kind", "made"], "left").join(real, ["kind", "made"], "left")
                  .withColumn("taken", F.coalesce(F.col("owner") != F.col("value"), F.lit(False)) | F.col("is_real").isNotNull())).checkpoint()
        if marked.where("taken").isEmpty():
            return state.where("attempt > 0").select("kind", "value", "attempt")
        state = marked.withColumn("attempt", F.col("attempt") + F.col("taken").cast("int"))


def pseudonymize(documents: DataFrame, key: bytes, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, the ``text`` with surrogates and the number of replaced mentions by kind.

    A NULL text stays NULL, and repeated rows stay with equal texts. ``key`` is the secret: without it surrogates can't be traced back, and
    with the same key and corpus they come out the same.
    """
    moved = resolve_collisions(distinct_values(documents, text_column=text_column), key)
    chosen = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    # Documents that mention a moved value get it from a join; these are few, as chance collisions are.
    id_type = chosen.schema["id"].dataType.simpleString()
    if moved.isEmpty():
        joined = chosen.withColumn("moved", F.lit(None).cast("array<struct<kind: string, value: string, attempt: int>>"))
    else:
        mentions = _mentions(chosen).join(moved, ["kind", "value"])
        by_text = mentions.groupBy("body").agg(F.collect_set(F.struct("kind", "value", "attempt")).alias("moved"))
        joined = chosen.withColumn("body", F.xxhash64("text")).join(by_text, "body", "left").select("id", "text", "moved")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                texts, counts = [], []
                for text, own in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                    new, found = (None, {}) if text is None else replace(text, key, {(m["kind"], m["value"]): m["attempt"] for m in own or []})
                    texts.append(new)
                    counts.append(list(found.items()))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.map_(pa.string(), pa.int64()))], [id_column, "text", "replaced"])

    return joined.mapInArrow(run, f"`{id_column}` {id_type}, text string, replaced map<string, bigint>")


def _mentions(texts: DataFrame) -> DataFrame:
    """``body`` (hash of the text), ``kind`` and ``value`` of every distinct mention."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(body, *name) for body, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for name in {(kind, value) for kind, value, _ in values(text)}]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.string(), pa.string()))], ["body", "kind", "value"])

    return texts.where("text is not null").select(F.xxhash64("text").alias("body"), "text").mapInArrow(find, "body long, kind string, value string")
