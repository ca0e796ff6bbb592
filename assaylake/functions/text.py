"""String cleaning and normalization for the laboratory export."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers used by the export. Matched exactly, including whitespace and case.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)


def null_if_missing(text: Column) -> Column:
    """Replace missing-value markers with null, leaving other values unchanged."""
    return F.when(~text.isin(*MISSING_MARKERS), text)


def stripped(text: Column | str) -> Column:
    """Strip leading and trailing whitespace; `trim` would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def words(text: Column | str) -> Column:
    """Split text into tokens on Unicode whitespace."""
    return F.regexp_extract_all(text, F.lit(r"\P{IsWhite_Space}+"), 0)


def title_case(text: Column | str) -> Column:
    """Capitalize each run of letters ("D'Essai", "24H"); `initcap` only splits on spaces."""

    def capitalize(token: Column) -> Column:
        word = F.concat(
            F.upper(F.left(token, F.lit(1))), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(r"\A\p{L}"), word).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(tokens, capitalize), "")


def fold_case_and_accents(text: Column | str) -> Column:
    """Lowercase text and strip French accents (precomposed or combining) for lenient matching."""
    folded = F.translate(F.lower(text), "àâäçéèêëîïôöùûüÿ", "aaaceeeeiioouuuy")
    return F.regexp_replace(folded, r"\p{M}", "")
