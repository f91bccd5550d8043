"""Licence scan by canonical digests.

Texts that say the same licence differ in case, punctuation, line breaks, the
copyright line and spelling.  All of that is normalised away, and the digest of
the entire text is joined to the digests of known licences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from motorlot.llm.licence_texts import LICENCES, TITLES, long_licences

# Spellings that count as equal: each of the first becomes the second.
SPELLINGS = {
    "licen[cs]e": "license",
    "sub license": "sublicense",
    "non infringement": "noninfringement",
    "acknowledgement": "acknowledgment",
    "merchantibility": "merchantability",
    "copyright owner": "copyright holder",
    "per cent": "percent",
    "https": "http",
    "library general public": "lesser general public",
    # A heading that some copies of the GNU licences leave out.
    "gnu (lesser )?general public license terms and conditions": "terms and conditions",
}
# The notice at the head of the GNU licences, which may be broken into lines anywhere.
GNU_NOTICE = r"copyright\W+c\W+(\d{4}\W+)+free software foundation\W+inc\b"
# The addresses that copies of the GNU licences give, by their age.
GNU_ADDRESS = r"\b(51 franklin st(reet)? fifth floor boston ma 02110 1301|59 temple place( suite 330)? boston ma 02111 1307|675 mass ave cambridge ma 02139)( usa)?\b"
# Lines, or their ends after a comma, that name the holder of the copyright or only reserve all rights.
COPYRIGHT_LINE = r"(?m)(^[^\p{L}\n]*|, *)(copyright[^\p{L}\n]*(\(c\)|©|\d{4}|yyyy)|(\(c\)|©)[^\p{L}\n]*(copyright|\d{4})|all rights reserved).*$"


def canonical(text: Column) -> Column:
    """Letters and digits of a text in lower case, single spaces between words, equal spellings made one."""
    text = F.regexp_replace(F.lower(text), GNU_NOTICE, "copyright (c)")
    text = F.regexp_replace(text, COPYRIGHT_LINE, " ")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")
    text = F.regexp_replace(F.regexp_replace(text, GNU_ADDRESS, " "), " +", " ")
    for other, usual in SPELLINGS.items():
        text = F.regexp_replace(text, rf"\b{other}(?=s?\b)", usual)
    return F.trim(text)


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence`` and ``text`` of standard licences, with and without their usual titles or appendix."""
    rows = [(name, f"{title}\n\n{text}") for name, text in LICENCES.items() for title in ("", *TITLES[name])]
    return spark.createDataFrame(rows + long_licences(), "licence string, text string")


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` and ``licence`` of every row of ``docs``.

    ``licence`` is the known licence that the entire text says, else NULL; of
    several names for one text, the first.  ``known`` has ``licence`` and ``text``
    and may hold any number of licences.  NULL texts have no digest.  Texts
    without a letter or digit match nothing.
    """
    names = known.where(canonical(F.col("text")) != "").groupBy(digest(F.col("text")).alias("digest")).agg(F.min("licence").alias("licence"))
    return docs.select("doc_id", digest(F.col("text")).alias("digest")).join(names, "digest", "left").select("doc_id", "digest", "licence")
