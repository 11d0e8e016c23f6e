"""Synthetic annotated sentences for training a PII detector when no labelled data is available.

In a template, ``#`` is a placeholder for a digit, ``%`` for a hexadecimal digit and ``?`` for a
letter. ``!`` is a valid Luhn check digit and ``~`` an invalid one. Anything after ``|`` is an
adjacent number that is not part of the value.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.llm.pii_candidates import (
    CARD,
    NEGATIVE_CONTEXT_KEYWORDS,
    CONTEXT_KEYWORDS,
    EMAIL,
    IP,
    PHONE,
    luhn_sum,
)

# Formats that are PII, except for card and phone numbers preceded by a negative context keyword.
_UNAMBIGUOUS_TEMPLATES = {
    EMAIL: (
        "?????.???? [at] ?????? [dot] com",
        "??????##(at)?????.org",
        "????? at ??????? dot net",
        "???? AT ????? DOT ??? DOT edu",
        "??????? @ ??????.??",
    ),
    IP: (
        "2001:%%%:%%%%:%:%%%%:%%%%:%%%:%%%%",
        "2a0#:%%%%::%%%",
        "fe80::%%%%:%%%:%%%%:%%%%",
    ),
    CARD: (
        "37## ###### ####!",
        "34############!",
        "4##############!",
        "4###.####.####.###!",
        "5### #### #### ###!| 0# 20##",
    ),
    PHONE: (
        "(###) ###-####",
        "+# (###) ###-####| ##########",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0## #### ####",
    ),
}
# Formats that are PII only when preceded by a context keyword.
_AMBIGUOUS_TEMPLATES = {
    CARD: ("4##############~", "5### #### #### ###~", "4###-####-####-###~"),
    PHONE: ("##########", "###-####", "### ### ###", "0###/#######", "###########"),
}
# Formats that are never PII: dates, times, amounts, ISBNs, MAC addresses and checksums.
_HARD_NEGATIVE_TEMPLATES = {
    IP: ("1#:3#", "0#:2#:5#", "%%:%%:%%:%%:%%:%%", "#:#", "###:##"),
    CARD: (
        "978-#-###-#####-#",
        "1" + "#" * 12,
        "%%a##############f%%%",
        "#" * 22,
        "# " * 24 + "#",
    ),
    PHONE: (
        "20##-0#-1#",
        "1#.0#.19##",
        "0#/2#/20##",
        "19##-20##",
        "#.########",
        "# ### ###",
        "##.###.###",
        "%%%c########e%%%",
        "3##.###.##.###",
        "# ## # ### ## #",
    ),
}
_ALPHABETS = {
    "#": string.digits,
    "%": string.digits + "abcdef",
    "?": string.ascii_lowercase,
}


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``text`` rows with ground-truth ``spans`` (``kind``, ``start``, ``end``), possibly empty."""

    def random_choice(choices: Column, *salts: Column | str) -> Column:
        row_hash = F.xxhash64("id", F.lit(seed), *map(F.lit, salts))
        return F.get(choices, F.pmod(row_hash, F.size(choices)).cast("int"))

    def to_array(choices: Sequence[str]) -> Column:
        return F.split(F.lit(";".join(choices)), ";")

    def render_template(template: Column, salt: str) -> Column:
        def render_char(char: Column, i: Column) -> Column:
            alphabets = (
                F.when(char == placeholder, to_array(chars))
                for placeholder, chars in _ALPHABETS.items()
            )
            return random_choice(F.coalesce(*alphabets, F.array(char)), salt, i)

        return F.array_join(F.transform(F.split(template, ""), render_char), "")

    template_groups = {
        "evident": _UNAMBIGUOUS_TEMPLATES,
        "ambiguous": _AMBIGUOUS_TEMPLATES,
        "lookalike": _HARD_NEGATIVE_TEMPLATES,
    }
    template_specs = [
        f"{group}\t{kind}\t{template}"
        for group, templates_by_kind in template_groups.items()
        for kind, templates in templates_by_kind.items()
        for template in templates
    ]
    spec = F.split(random_choice(to_array(template_specs), "form"), "\t")
    sampled = spark.range(count, numPartitions=1).select(
        "id",
        spec[0].alias("group"),
        spec[1].alias("kind"),
        render_template(F.split_part(spec[2], F.lit("|"), F.lit(1)), "value").alias(
            "value"
        ),
        F.split_part(spec[2], F.lit("|"), F.lit(2)).alias("neighbour"),
        random_choice(to_array(["none", "none", "cue", "counter"]), "context").alias(
            "context"
        ),
    )

    group, kind, value, context = map(F.col, ("group", "kind", "value", "context"))
    keywords = F.coalesce(
        *(
            F.when(kind == name, to_array(words))
            for name, words in CONTEXT_KEYWORDS.items()
        )
    )
    context_word = (
        F.when(context == "cue", random_choice(keywords, "word"))
        .when(
            context == "counter",
            random_choice(to_array(NEGATIVE_CONTEXT_KEYWORDS), "word"),
        )
        .otherwise("??????")
    )
    separator = random_choice(to_array([" ", ": ", " ?? ", " ?????? ?? "]), "link")
    suffix = random_choice(to_array([".", ", ????", " ??? ?????", "\n??"]), "tail")
    checksum_offset = value.contains("~").cast("int") - luhn_sum(
        F.translate(value, "!~", "00")
    )
    check_digit = F.coalesce(
        F.pmod(checksum_offset, F.lit(10)).cast("string"), F.lit("")
    )
    is_negated_by_context = (context == "counter") & kind.isin(CARD, PHONE)
    parts = sampled.select(
        "kind",
        render_template(
            F.concat(F.lit("???? ??? "), context_word, separator), "lead"
        ).alias("lead"),
        F.regexp_replace(value, "[!~]", check_digit).alias("value"),
        render_template(F.concat("neighbour", suffix), "tail").alias("tail"),
        F.when(group == "evident", ~is_negated_by_context)
        .otherwise((group == "ambiguous") & (context == "cue"))
        .alias("is_personal"),
    )
    start = F.length("lead")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return parts.select(
        F.concat("lead", "value", "tail").alias("text"),
        F.array_repeat(span, F.col("is_personal").cast("int")).alias("spans"),
    )
