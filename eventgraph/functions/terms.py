"""Column expressions for formatting and parsing RDF terms: node labels, predicates and literals."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    replace,
    substring,
    substring_index,
    when,
    zeroifnull,
)

XSD = "http://www.w3.org/2001/XMLSchema#"

# Escape sequences for literals. Backslash must come first to avoid double escaping.
ESCAPES = {"\\": r"\\", '"': r"\"", "\n": r"\n", "\r": r"\r", "\t": r"\t"}

# Possessive quantifiers prevent a regex stack overflow on very long literals.
_BLANK_NODE_PATTERN = r"_:[A-Za-z0-9]++"
_IRI_PATTERN = r"<[^ <>]++>"
_LITERAL_PATTERN = rf'"(?:[^"\\]++|\\["\\nrt])*+"(?:\^\^{_IRI_PATTERN})?'
TRIPLE_LINE_PATTERN = rf"\A{_BLANK_NODE_PATTERN} {_IRI_PATTERN} (?:{_BLANK_NODE_PATTERN}|{_LITERAL_PATTERN}) \.\z"


def _apply_replacements(
    text: Column, replacements: Iterable[tuple[str, str]]
) -> Column:
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text


def escape(text: Column) -> Column:
    """Escape text for use in a single-line, double-quoted literal."""
    return _apply_replacements(text, ESCAPES.items())


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`.

    Escaped backslashes are first replaced with a placeholder that valid literals never use, so
    that a backslash followed by ``n`` is not mistaken for a line feed.
    """
    replacements = [
        (escaped, char) for char, escaped in ESCAPES.items() if char != "\\"
    ]
    unescaped = _apply_replacements(
        text, [(r"\\", r"\b"), *replacements, (r"\b", "\\")]
    )
    return when(text.contains("\\"), unescaped).otherwise(text)


def label(prefix: str, node_id: Column | str) -> Column:
    """Build a blank node label such as ``_:user7``, or null if the id is null."""
    return concat(lit(f"_:{prefix}"), node_id)


def literal(escaped: Column, datatype: str | None = None) -> Column:
    """Quote escaped text, optionally with an XML Schema datatype tag. Nulls are preserved."""
    return concat(lit('"'), escaped, lit(f'"^^<{XSD}{datatype}>' if datatype else '"'))


def split_terms(line: Column) -> dict[str, Column]:
    """Split a well-formed line into its raw subject, predicate and object."""
    subject = extract_subject(line)
    subject_and_predicate = substring_index(line, " ", 2)
    return {
        "subject": subject,
        "predicate": _trim_bytes(subject_and_predicate, octet_length(subject) + 1, 0),
        "object": _trim_bytes(line, octet_length(subject_and_predicate) + 1, len(" .")),
    }


def extract_subject(line: Column) -> Column:
    """Return the first token of a line, which is the subject if the line is well-formed."""
    return substring_index(line, " ", 1)


def extract_term_value(term: Column, datatype: Column | None = None) -> Column:
    """Strip a term's angle brackets or quotes, and its ``datatype`` tag if given."""
    tag_bytes = (
        0 if datatype is None else zeroifnull(octet_length(datatype) + len("^^<>"))
    )
    return _trim_bytes(term, 1, tag_bytes + 1)


def extract_datatype(term: Column) -> Column:
    """Return an object term's datatype IRI without angle brackets, or null if it has none."""
    return when(term.endswith(">"), _trim_bytes(substring_index(term, "<", -1), 0, 1))


def _trim_bytes(text: Column, leading: Column | int, trailing: Column | int) -> Column:
    """Trim bytes from both ends. Using character offsets would scan the whole string twice."""
    length = octet_length(text) - leading - trailing
    return substring(text.cast("binary"), leading + 1, length).cast("string")
