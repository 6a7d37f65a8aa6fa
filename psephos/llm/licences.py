"""Find licence texts by digests of their canonical form.

Case, punctuation, white space, copyright lines and equivalent spellings make no
difference. What is left is digested and joined with the digests of known
texts, so a match is a match of the entire text.
"""

from __future__ import annotations

import json
import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that licence texts use for the same thing, and the one they become.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "merchantibility": "merchantability",
    "organisation": "organization",
    "copyright holder": "copyright owner",
    "v2": "version 2",
    "v3": "version 3",
}

# Ways to say in a line that something is under a licence.
SUBJECTS = ("work", "project", "software", "program", "code", "source code", "file", "library", "package", "repository")
UNDER = [f"{how} under" for how in ("licensed", "released", "distributed", "available")]
UNDER += [f"this {what} is {how}" for what in SUBJECTS for how in UNDER]


def catalogue() -> dict[str, list[str]]:
    """Known texts of each licence: a short notice, the complete texts, and other notices."""
    known = {}
    for licence, own in json.loads(files(__package__).joinpath("licences.json").read_text("utf-8")).items():
        names = [*own["names"], licence]
        # a copy may leave the heading out; short licences have none of their own and get one by name
        headings = own["headings"] or [
            f"{the}{name}{short}" for name in own["names"] for the in ("", "The ") for short in ("", f" ({licence})")]
        headings = ["", *headings]
        if not own["headings"]:
            headings += [f"{heading}\nAll rights reserved." for heading in headings]
        texts = [f"{heading}\n{text}" for text in own["texts"] for heading in headings]
        # copies differ in the publisher's addresses
        texts += [t.replace("https://", "http://") for t in texts if "https://" in t]
        texts += [old for t in texts if (old := re.sub(
            r"51 Franklin Street, Fifth Floor,\s+Boston,\s+MA\s+02110-1301",
            "59 Temple Place, Suite 330, Boston, MA 02111-1307", t)) != t]
        notices = [f"{under} {the}{name}" for name in names for under in UNDER for the in ("the ", "")]
        known[licence] = [notices[0], *texts, *notices[1:], *own["notices"], f"SPDX-License-Identifier: {licence}"]
    return known


KNOWN = catalogue()


# A line that names an owner: with a year, with the sign or (c), or with a name. Lines of prose that begin with
# the word, such as "copyright notice", stay.
COPYRIGHT = (r"(?m)^\W*(?:(?i:copyright\b|\(c\)|©).*\d{4}.*|©.*|(?i:copyright)[ \t]*(?:\([cC]\)|©).*"
             r"|(?i:copyright)[ \t]+(?:by[ \t]+)?(?!(?i:notices?|holders?|owners?|licen[cs]es?|laws?|acts?|interests?"
             r"|rights?|statements?|disclaimers?|treaty|office)\b)\p{Lu}[\p{Ll}.].*)$")


def canonical(text: Column) -> Column:
    """The text as words that licences have in common, single-spaced; empty for null."""
    lines = F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), COPYRIGHT, " "))
    words = F.trim(F.regexp_replace(lines, r"[^\p{L}\p{N}]+", " "))
    for spelling, usual in SPELLINGS.items():
        words = F.regexp_replace(words, rf"\b{spelling}\b", usual)
    return words


def known_licences(spark: SparkSession, texts: dict[str, list[str]] = KNOWN) -> DataFrame:
    """(licence, digest) of known texts."""
    rows = [(name, text) for name, own in texts.items() for text in own]
    return (spark.createDataFrame(rows, "licence string, text string")
            .select("licence", F.md5(canonical(F.col("text"))).alias("digest")).distinct())


def find(texts: DataFrame, licences: DataFrame) -> DataFrame:
    """Rows of ``texts`` whose entire ``text`` is a known licence, with ``licence`` added.

    Other columns stay, one called ``licence`` is replaced. Null and empty texts match nothing.
    """
    digested = texts.drop("licence").withColumn("digest", F.md5(canonical(F.col("text"))))
    return digested.join(licences, "digest").drop("digest")


def scan(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """Licences of documents: doc_id, licence, line (number from 1; null: the whole text).

    Each document is looked up as a whole, and each of its lines as a text of
    its own. A document of one line is reported as a whole. Repeated rows are
    reported each.
    """
    units = F.split("text", "\n")
    one = F.array(F.struct(F.lit(None).cast("int").alias("line"), F.col("text").alias("text")))
    lines = F.when(F.size(units) > 1, F.concat(one, F.transform(units, lambda t, i: F.struct(
        (i + 1).alias("line"), t.alias("text"))))).otherwise(one)
    texts = docs.select("doc_id", F.inline(lines))
    return find(texts, licences).select("doc_id", "licence", "line")
