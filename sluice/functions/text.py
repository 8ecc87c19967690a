"""Parsing and normalization of JSON, comma-separated lists and free-form text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_strict_json(
    text: Column | str, data_type: str, sentinel: str, hash_key: int | str
) -> Column:
    """Parse ``text`` as exactly one JSON value of ``data_type``, returning null otherwise.

    ``from_json`` ignores trailing content, so the text is wrapped as the first element of a
    two-element array. The second is ``sentinel`` with the text's hash at ``hash_key``, which input
    that closes the array early cannot forge.
    """
    checksum = F.md5(text)
    prefix, suffix = sentinel.split("%s")
    wrapped = F.concat(
        F.lit("["), text, F.lit(f",{prefix}"), checksum, F.lit(f"{suffix}]")
    )
    parsed = F.from_json(wrapped, f"array<{data_type}>", _STRICT_JSON)

    def has_valid_sentinel(pair: Column) -> Column:
        trailer = F.get(pair, 1)
        actual_checksum = (
            F.get(trailer, hash_key) if isinstance(hash_key, int) else trailer[hash_key]
        )
        return (F.size(pair) == 2) & (actual_checksum == checksum)

    return F.get(F.get(F.filter(F.array(parsed), has_valid_sentinel), 0), 0)


def parse_json_array(text: Column | str) -> Column:
    """Parse a JSON array into strings, with non-strings as compact JSON; null for other input."""
    return _parse_strict_json(text, "array<string>", '["%s"]', 0)


def parse_json_fields(text: Column | str, names: Sequence[str]) -> Column:
    """Parse the named fields of a JSON object into a struct of strings; null for other input."""
    fields = ",".join(f"{name}:string" for name in names)
    return _parse_strict_json(
        text, f"struct<{fields}>", f'{{"{names[0]}":"%s"}}', names[0]
    )


def clean_names(names: Column) -> Column:
    """Trim and deduplicate an array of names, dropping null and empty entries."""
    trimmed = F.transform(names, lambda name: F.trim(name))
    return F.array_distinct(F.filter(trimmed, lambda name: name != ""))


def parse_comma_list(text: Column | str) -> Column:
    """Split a comma-separated list into distinct, trimmed, non-empty names."""
    return clean_names(F.split(text, ","))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only spaces."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text to standardize manually entered values."""
    return F.lower(F.trim(text))


def mask_numbers(text: Column | str) -> Column:
    """Normalize text, replace each digit sequence with ``#`` and collapse repeated spaces."""
    return F.regexp_replace(
        F.regexp_replace(normalize_text(text), "[0-9]+", "#"), " {2,}", " "
    )


def digest(text: Column | str) -> Column:
    """Return a 32-byte SHA-256 hash to shuffle in place of long text when only equality matters."""
    return F.unhex(F.sha2(text, 256))
