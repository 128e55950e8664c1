"""Join keys derived from free-text names and tax ids.

Both keys are plain column expressions, so they run inside whole-stage
codegen and can be used in joins, groupings and filters alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratalink.functions.columns import as_column

# Noise suffix removed from institution names before matching: the registry
# lists prudential conglomerates as "<NAME> - PRUDENCIAL".
DEFAULT_NAME_NOISE = (" PRUDENCIAL",)


def name_key(
    c: Column | str,
    noise: tuple[str, ...] = DEFAULT_NAME_NOISE,
    fold_accents: bool = False,
    collapse_spaces: bool = False,
) -> Column:
    """Normalise an institution name for equality matching.

    Upper-cases, removes every occurrence of each noise string (a noise string
    starts with its separating space, so it is removed together with it), then
    deletes every character other than A-Z, 0-9 and space, and trims.  By
    default accented letters are deleted (``Itaú`` gives ``ITA``) and inner
    runs of spaces are kept; both can be changed with the options.  Null stays
    null.
    """
    out = F.upper(as_column(c))
    if fold_accents:
        out = F.translate(out, "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ", "AAAAAEEEEIIIIOOOOOUUUUCN")
    for word in noise:
        out = F.replace(out, F.lit(word.upper()), F.lit(""))
    out = F.regexp_replace(out, "[^A-Z0-9 ]", "")
    if collapse_spaces:
        out = F.regexp_replace(out, " {2,}", " ")
    return F.trim(out)


def digits_only(c: Column | str) -> Column:
    """Keep the ASCII digits of a value; no padding, no check-digit test."""
    return F.regexp_replace(as_column(c), "[^0-9]", "")


def id_key(c: Column | str, strip_zeros: bool = True, empty_as_null: bool = False) -> Column:
    """Normalise a tax id (full CNPJ or its 8-digit root) for equality matching.

    Keeps digits only, then removes leading zeros so padded and unpadded
    spellings agree (all zeros give ``'0'``).  A value without digits gives the
    empty key, which equals other empty keys unless ``empty_as_null``.  Null
    stays null.
    """
    out = digits_only(c)
    if strip_zeros:
        out = F.regexp_replace(out, "^0+(?=.)", "")
    if empty_as_null:
        out = F.when(out != "", out)
    return out


def entity_key(tax_id: Column | str, name: Column | str) -> Column:
    """Institution identity for complaint rows: ``id:<id key>`` when a tax id is
    present, otherwise ``name:<name as written>`` (conglomerate rows carry no
    tax id)."""
    tax_id, name = as_column(tax_id), as_column(name)
    return F.when(tax_id.isNotNull(), F.concat(F.lit("id:"), id_key(tax_id))).otherwise(
        F.concat(F.lit("name:"), name)
    )
