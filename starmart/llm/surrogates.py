"""Personal data replaced by made-up values of the same kind and form.

One pattern finds mail addresses, access keys, IP addresses, card and telephone
numbers, and names that follow a title or words such as "my name is", or begin
with a well-known given name. Where such a person is later called by one name
only, that name gets the same surrogate.
A find is made of values: a mail address of a mailbox and a domain, a name of
given and family name. Every distinct value gets one surrogate, drawn from a
secret key, so it is the same wherever the value occurs, however it is written
there: upper or lower case and a number's punctuation stay those of the place.

Surrogates fit what they replace. Given names keep their gender, letters their
script, card numbers pass the check-digit test exactly if the real ones do, and
domains end in .example, which nobody can own.

No two values share a surrogate, and none equals a value that occurs in the
corpus. Candidates are compared over all documents; those that clash are drawn
again until none is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.shared import materialise

# Titles by the gender they tell; "" tells none.
TITLES = {
    "f": "Mrs Ms Miss Madam Frau Madame Mme Señora Sra Doña Госпожа".split(),
    "m": "Mr Sir Herr Monsieur Señor Sr Don Господин".split(),
    "": "Dr Prof Professor Доктор".split(),
}
# Given names by script and gender: they are recognised in texts and drawn as surrogates.
GIVEN = {
    ("latin", "f"): "Alice Anna Barbara Clara Diana Elena Emma Hanna Julia Laura Maria Nora Olivia Petra Sofia Susan".split(),
    ("latin", "m"): "Adam Bruno Carlos David Emil Felix Hugo James John Jonas Martin Oscar Paul Peter Robert Thomas".split(),
    ("cyrillic", "f"): "Алла Анна Вера Галина Дарья Елена Ирина Ольга".split(),
    ("cyrillic", "m"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл".split(),
}
# Family names are made of syllables and an ending that suits every gender.
FAMILY = {
    "latin": ("ba co da fe ga hi jo ka le mi no pa ri so tu va".split(), "rell"),
    "cyrillic": ("ба ве га до жу за ки ла ме но по ра си та фе ша".split(), "ренко"),
}
# Given names beyond the listed ones are made of the same syllables and an ending that tells the gender.
GIVEN_ENDINGS = {("latin", "f"): "lina", ("latin", "m"): "mir", ("cyrillic", "f"): "лина", ("cyrillic", "m"): "мир"}
# Letters that letters of a script are replaced by.
LETTERS = {
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшэюя",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχψω",
    r"\p{L}": "abcdefghijklmnopqrstuvwxyz",
}
# Draws after which a kind of value is taken to have no free surrogates left.
MOST_DRAWS = 60

# A possessive s does not belong to the name.
_WORD = r"\p{Lu}(?:[\p{L}-]|['’](?!s(?!\p{L}))(?=\p{L})){1,40}"
_TITLE = rf"(?:{'|'.join(title for titles in TITLES.values() for title in titles)})\.? "
_KNOWN = rf"(?:{'|'.join(name for names in GIVEN.values() for name in names)})"
# Words after which two capitalised ones are a person's name.
_INTRODUCED = r"(?<=(?:[Nn]ame is|[Nn]ame:|[Nn]amed|[Ss]igned by|[Ss]incerely,|[Rr]egards,|Dear)[ \n])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
EMAIL = r"[\p{L}\p{N}_.%+-]{1,64}+@[\p{L}\p{N}-]{1,63}+(?:\.[\p{L}\p{N}-]{1,63}+){1,8}"
IP = rf"{_OCTET}(?:\.{_OCTET}){{3}}(?![\p{{L}}\d]|\.\d)"
# Short forms need two groups before the double colon and begin like an assigned address, so code such as a::b stays.
_HEX = r"[0-9A-Fa-f]{1,4}"
IPV6 = (
    rf"(?<!(?<![\p{{L}}\p{{N}}]){_HEX}:)(?:{_HEX}(?::{_HEX}){{7}}"
    rf"|(?:[23][0-9A-Fa-f]{{3}}:{_HEX}|[Ff][C-Fc-f][0-9A-Fa-f]{{2}})(?::{_HEX}){{0,5}}::(?:{_HEX}(?::{_HEX}){{0,5}})?)(?![\p{{L}}\p{{N}}_:])"
)
CARD = r"(?:\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,7}|\d{4}(?<by>[ -])\d{6}\k<by>\d{4,5}|\d{13,19})(?![\p{L}\d])"
# A subscriber's number in one piece or in groups, after a country code or an area code with its leading zero.
_SUBSCRIBER = r"(?:\d{5}[ -]\d{3,6}|\d{5,8}(?:-\d{1,4})?|\d{2,4}(?:[ .-]\d{2,4}){1,4})(?![\p{L}\d]|:\d)"
_DATE = r"\d\d ?[ ./-] ?(?:\d\d[ ./-])?(?:19|20)\d\d(?!\d)"
PHONE = (
    r"(?:\+\d{1,3}[ .-]?(?:\(0\) ?)?[1-9]|0[1-9])(?<gap>[ .-])\d\d(?:\k<gap>\d\d){3}(?![\p{L}\d]|:\d)|"
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\d{2,4}[ .-]\d{3,4}[ .-]\d{3,4}|(?<=\+\d{1,3})\d{7,12})(?![\p{L}\d])"
    r"|\d{3}-\d{2}-\d{4}(?![\p{L}\d])"
    rf"|\+(?=(?:[ ()./-]{{0,3}}\d){{8}})\d{{1,3}}[ .-]?(?:\(0\) ?)?(?:\(\d{{1,5}}\) ?|\d{{1,5}}(?: ?[/-] ?|[ .])){_SUBSCRIBER}"
    rf"|(?<!\d[./-])(?=\(?0[1-9](?:[ ()./-]{{0,3}}\d){{7}})(?!{_DATE})(?:\(0\d{{1,5}}\) ?|0\d{{1,5}}(?: ?[/-] ?| )){_SUBSCRIBER}"
)
SECRET = r"(?=[A-Za-z_]{0,80}\d)(?=[\d_]{0,80}[A-Za-z])\w{20,}+(?!\p{L})"
NAME = rf"(?:{_TITLE}{_WORD}(?: {_WORD})?|{_KNOWN} {_WORD}|{_INTRODUCED}{_WORD} {_WORD})"
# Every find begins where no letter, digit or sign of an address stands before it.
FINDS = (
    rf"(?<![\p{{L}}\p{{N}}_.%+-])(?:{EMAIL})"
    rf"|(?<![\p{{L}}\p{{N}}_])(?:(?=[0-9A-Fa-f]{{1,4}}:){IPV6}|(?=[\d(+])(?:{IP}|{CARD}|{PHONE})|(?=\w{{20}}){SECRET}|(?=\p{{Lu}}){NAME})"
)


def find(text: Column) -> Column:
    """Everything in a text that is to be replaced, in order."""
    return F.regexp_extract_all(text, F.lit(FINDS), F.lit(0))


def _all_groups(address: Column) -> Column:
    """An IPv6 address with all eight groups of four digits."""
    start, end = (F.filter(F.split(F.coalesce(F.get(F.split(address, "::"), at), F.lit("")), ":"), lambda g: g != "") for at in (0, 1))
    left_out = F.array_repeat(F.lit("0"), F.lit(8) - F.size(start) - F.size(end))
    return F.array_join(F.transform(F.concat(start, left_out, end), lambda group: F.lpad(group, 4, "0")), ":")


def _values(finds: DataFrame) -> DataFrame:
    """Each find's values: find, place among its values, what stands before it, kind, written form and plain value."""
    found = F.col("find")
    title = F.regexp_extract(found, rf"^({_TITLE})", 1)
    names = F.split(F.substr(found, F.length(title) + 1), " ")
    told = F.rtrim(F.regexp_replace(title, r"\.", ""))
    gender = F.lit("")
    for sex in "fm":
        known = [name for (_, of), some in GIVEN.items() if of == sex for name in some]
        gender = F.when(told.isin(TITLES[sex]) | ((told.isin(TITLES[""]) | (told == "")) & names[0].isin(known)), sex).otherwise(gender)

    def value(before: Column | str, kind: Column, written: Column) -> Column:
        before = F.lit(before) if isinstance(before, str) else before
        return F.struct(before.alias("before"), kind.alias("kind"), written.alias("written"))

    # Country code and leading zero stay, so a number is the same with either.
    country = F.regexp_extract(found, r"^((?:\+\d{1,3}[ .-])?(?:\(0\) ?|\(?0)?)", 1)
    given = value(title, F.concat(F.lit("given "), gender), names[0])
    parts = (
        F.when(
            found.contains("@"),
            F.array(
                value("", F.lit("mailbox"), F.substring_index(found, "@", 1)),
                value("@", F.lit("domain"), F.substring_index(found, "@", -1)),
            ),
        )
        .when(found.rlike(rf"^{IP}$"), F.array(value("", F.lit("ip"), found)))
        .when(found.rlike(rf"^{IPV6}$"), F.array(value("", F.lit("ipv6"), found)))
        .when(found.rlike(rf"^{CARD}$"), F.array(value("", F.lit("card"), found)))
        .when(found.rlike(r"^[\d +()./-]+$"), F.array(value(country, F.lit("phone"), F.substr(found, F.length(country) + 1))))
        .when(found.rlike(r"\d"), F.array(value("", F.lit("secret"), found)))
        .when(F.size(names) == 1, F.array(value(title, F.lit("family"), names[0])))
        .otherwise(F.array(given, value(" ", F.lit("family"), names[1])))
    )
    plain = (
        F.when(F.col("kind").isin("card", "phone"), F.regexp_replace("written", r"\D", ""))
        .when(F.col("kind").isin("secret", "ip"), F.col("written"))
        .when(F.col("kind") == "ipv6", _all_groups(F.lower("written")))
        .otherwise(F.lower("written"))
    )
    values = finds.select("find", F.posexplode(parts).alias("place", "part"), F.lower(F.array_join(names, " ")).alias("person"))
    return _same_gender(values.select("find", "place", "part.*", "person").withColumn("value", plain)).drop("person")


def _same_gender(values: DataFrame) -> DataFrame:
    """Given names whose title tells no gender take the one that the same person's other titles tell, if they agree."""
    told = values.where("kind in ('given f', 'given m')").groupBy("person").agg(F.min("kind").alias("told"), F.max("kind").alias("also"))
    open_ones = values.where("kind = 'given '").join(told.where("told = also"), "person", "left")
    settled = open_ones.withColumn("kind", F.coalesce("told", "kind")).select(*values.columns)
    return values.where("kind != 'given '").unionByName(settled)


def _pick(options: list[str] | str, *seed: Column | int) -> Column:
    """One of the options, as the seed decides."""
    number = F.pmod(F.xxhash64(*[F.lit(s) if isinstance(s, int) else s for s in seed]), F.lit(len(options)))
    return F.element_at(F.array(*map(F.lit, options)), (number + 1).cast("int"))


def _scrambled(value: Column, seed: Column) -> Column:
    """Letters become letters of the same script and case, digits digits; hexadecimal values stay hexadecimal."""
    hexadecimal = value.rlike("^[0-9A-Fa-f]+$")

    def other(char: Column, at: Column) -> Column:
        letter = F.when(hexadecimal, _pick("abcdef", seed, at))
        for script, letters in LETTERS.items():
            letter = letter.when(char.rlike(script), _pick(letters, seed, at))
        letter = F.when(char == F.lower(char), letter).otherwise(F.upper(letter))
        return F.when(char.rlike(r"\p{N}"), _pick("0123456789", seed, at)).when(char.rlike(r"\p{L}"), letter).otherwise(char)

    return F.array_join(F.transform(F.split(value, ""), other), "")


def check_sum(digits: Column) -> Column:
    """The Luhn sum modulo 10, which is 0 for valid card numbers."""
    doubled = lambda digit: F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
    weighed = F.transform(
        F.split(F.reverse(digits), ""), lambda d, at: F.when(at % 2 == 1, doubled(d.cast("int"))).otherwise(d.cast("int"))
    )
    return F.aggregate(weighed, F.lit(0), lambda total, digit: total + digit) % 10


def _candidate(secret: str, draw: int) -> Column:
    """The surrogate that a kind's value gets in the given draw; later draws make longer names, mailboxes and domains."""
    value, kind = F.col("value"), F.col("kind")
    keyed = F.concat_ws("\0", F.lit(secret), kind, value, F.lit(str(draw)))
    seed = F.sha2(F.concat(F.lit(secret), F.sha2(keyed, 256)), 256)
    cyrillic = value.rlike(r"\p{IsCyrillic}")

    def given(script: str) -> Column:
        if draw:
            stem = [_pick(FAMILY[script][0], seed, i) for i in range(draw + 1)]
            drawn = {sex: F.concat(*stem, F.lit(GIVEN_ENDINGS[script, sex])) for sex in "fm"}
            drawn[""] = F.concat(*stem, _pick([GIVEN_ENDINGS[script, sex] for sex in "fm"], seed, -1))
        else:
            drawn = {sex: _pick(GIVEN[script, sex], seed, 0) for sex in "fm"}
            drawn[""] = _pick(GIVEN[script, "f"] + GIVEN[script, "m"], seed, 0)
        return F.when(kind == "given f", drawn["f"]).when(kind == "given m", drawn["m"]).otherwise(drawn[""])

    def family(script: str) -> Column:
        syllables, ending = FAMILY[script]
        return F.concat(*[_pick(syllables, seed, i) for i in range(draw + 3)], F.lit(ending))

    scrambled = _scrambled(value, seed)
    body = F.concat(F.left(value, F.lit(1)), F.substr(scrambled, F.lit(2), F.length(value) - 2))
    check = F.pmod(check_sum(value) - check_sum(F.concat(body, F.lit("0"))), F.lit(10))
    octets = [F.pmod(F.xxhash64(seed, F.lit(i)), F.lit(256 if i else 223)) + (0 if i else 1) for i in range(4)]
    # 2001:db8 is set aside for examples.
    groups = F.regexp_replace(F.left(seed, F.lit(24)), "(.{4})", ":$1")
    longer = [_pick("0123456789", seed, -i) for i in range(1, draw + 1)]
    return (
        F.when(kind == "domain", F.concat(_scrambled(F.regexp_replace(value, r"\.[^.]*$", ""), seed), *longer, F.lit(".example")))
        .when(kind == "ip", F.concat_ws(".", *octets))
        .when(kind == "ipv6", F.concat(F.lit("2001:0db8"), groups))
        .when(kind == "card", F.concat(body, check.cast("string")))
        .when(kind.startswith("given"), F.lower(F.when(cyrillic, given("cyrillic")).otherwise(given("latin"))))
        .when(kind == "family", F.when(cyrillic, family("cyrillic")).otherwise(family("latin")))
        .when(kind == "mailbox", F.concat(scrambled, *longer))
        .when((kind == "secret") | (kind == "phone"), scrambled)
    )


def draw_surrogates(values: DataFrame, secret: str) -> DataFrame:
    """kind, value and surrogate of every distinct (kind, value).

    A candidate that equals a real value or an earlier surrogate of its kind is
    drawn again; of several values with one candidate the smallest keeps it.
    """
    real = materialise(values.select("kind", "value").distinct(), "values")
    taken = real.select("kind", F.col("value").alias("surrogate"))
    left, settled = real, []
    for draw in range(MOST_DRAWS):
        drawn = left.withColumn("surrogate", _candidate(secret, draw))
        first = drawn.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        won = materialise(first.join(taken, ["kind", "surrogate"], "left_anti").select("kind", "value", "surrogate"), "surrogates")
        settled.append(won)
        taken = taken.unionByName(won.select("kind", "surrogate"))
        left = materialise(left.join(won, ["kind", "value"], "left_anti"), "clashes")
        if left.isEmpty():
            found = settled[0]
            for more in settled[1:]:
                found = found.unionByName(more)
            return found
    raise ValueError(f"no free surrogates left for {[row.kind for row in left.select('kind').distinct().collect()]}")


def _is_name() -> Column:
    return F.col("kind").startswith("given") | (F.col("kind") == "family")


def _written_alike(written: Column, surrogate: Column) -> Column:
    """The surrogate in the letter case or with the punctuation of the value it replaces."""
    place = lambda at: F.length(F.regexp_replace(F.substr(written, F.lit(1), at + 1), r"\D", ""))
    punctuated = F.transform(
        F.split(written, ""), lambda char, at: F.when(char.rlike(r"\d"), F.substr(surrogate, place(at), F.lit(1))).otherwise(char)
    )
    return (
        F.when(F.col("kind").isin("card", "phone"), F.array_join(punctuated, ""))
        .when(F.col("kind").isin("secret", "ip", "ipv6"), surrogate)
        .when((written == F.upper(written)) & (written != F.lower(written)), F.upper(surrogate))
        .when(_is_name(), F.initcap(surrogate))
        .otherwise(surrogate)
    )


def _filled(pieces: Column, between: Column) -> Column:
    """The pieces as one text, with the n-th of ``between`` after the n-th piece."""
    return F.array_join(F.transform(pieces, lambda piece, at: F.concat(piece, F.coalesce(F.get(between, at), F.lit("")))), "")


def _rename_mentions(text: Column, pieces: Column, names: Column) -> Column:
    """The pieces between a text's finds, with surrogates for single names (old, new) of the people found.

    A word that the text also writes small, between spaces, is taken for a common word and stays.
    """
    names = F.filter(names, lambda name: ~F.contains(text, F.concat(F.lit(" "), F.lower(name["old"]), F.lit(" "))))
    any_name = F.array_join(F.transform(names, lambda name: name["old"]), "|")
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}_@-])(?=\p{Lu})(?:"), any_name, F.lit(r")(?![\p{L}\p{N}_@-])"))

    def rename(piece: Column, known: Column) -> Column:
        new = lambda word: F.get(F.filter(known["names"], lambda name: name["old"] == word), F.lit(0))["new"]
        return _filled(F.split(piece, known["pattern"], -1), F.transform(F.regexp_extract_all(piece, known["pattern"], F.lit(0)), new))

    # As the one element of an array, the names and their pattern are built once for all pieces.
    known = F.array(F.struct(names.alias("names"), pattern.alias("pattern")))
    renamed = lambda k: F.when(F.size(k["names"]) > 0, F.transform(pieces, lambda piece: rename(piece, k))).otherwise(pieces)
    return F.get(F.transform(known, renamed), F.lit(0))


def replace_personal_data(documents: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """The documents with surrogates in ``text``, and ``replaced``, the number of finds in it (later single names aside).

    Null texts stay null with 0 finds, and texts without finds stay as they
    are. Equal texts stay equal. Other columns pass through, except an older
    ``replaced``. Whoever knows ``secret`` can repeat the draw, so keep it safe.

    Texts are never grouped: the finds of each text, as a list, are looked up
    in a table of distinct lists.
    """
    columns = [c for c in documents.columns if c != "replaced"]
    finds = find(F.col(text))
    list_key = lambda found: F.sha2(F.array_join(found, "\0"), 256)
    lists = documents.select(finds.alias("finds")).where(F.size("finds") > 0)
    lists = materialise(lists.groupBy(list_key(F.col("finds")).alias("list")).agg(F.first("finds").alias("finds")), "finds")
    placed = lists.select("list", F.posexplode("finds").alias("at", "find"))
    values = materialise(_values(placed.select("find").distinct()), "find-values")
    named = values.join(draw_surrogates(values, secret), ["kind", "value"])
    part = F.struct("place", F.concat("before", _written_alike(F.col("written"), F.col("surrogate"))).alias("new"))
    joined = lambda parts: F.array_join(F.transform(F.array_sort(parts), lambda p: p["new"]), "")
    forms = [F.col("written"), F.initcap("value"), F.upper("value")]
    names = F.array(*[F.struct(form.alias("old"), _written_alike(form, F.col("surrogate")).alias("new")) for form in forms])
    names = F.flatten(F.collect_list(F.when(_is_name(), names))).alias("names")
    renamed = materialise(named.groupBy("find").agg(joined(F.collect_list(part)).alias("new"), names), "renamed")
    new = F.transform(F.array_sort(F.collect_list(F.struct("at", "new"))), lambda p: p["new"])
    names = F.array_distinct(F.flatten(F.collect_list("names"))).alias("_names")
    new_lists = materialise(placed.join(renamed, "find").groupBy("list").agg(new.alias("_new"), names), "new-finds")

    # Texts without finds get keys of their own, so that they do not meet in one partition.
    apart = F.xxhash64(*[F.col(c) for c in columns if c != text and not _nested(documents, c)], F.col(text)).cast("string")
    keyed = documents.select(*columns, finds.alias("_finds"))
    keyed = keyed.withColumn("_list", F.when(F.size("_finds") > 0, list_key(F.col("_finds"))).otherwise(apart))
    keyed = keyed.withColumn("_count", F.greatest(F.size("_finds"), F.lit(0))).drop("_finds")
    filled = _filled(_rename_mentions(F.col(text), F.split(F.col(text), FINDS, -1), F.col("_names")), F.col("_new"))
    result = keyed.join(new_lists, keyed["_list"] == new_lists["list"], "left")
    replaced = F.when(F.col("_count") > 0, filled).otherwise(F.col(text)).alias(text)
    return result.select(*[replaced if c == text else c for c in columns], F.col("_count").alias("replaced"))


def _nested(documents: DataFrame, column: str) -> bool:
    return documents.schema[column].dataType.typeName() in ("map", "variant")
