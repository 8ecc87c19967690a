"""Column expressions that parse SELECT statements stored as SQL text.

The statements are treated as data: there are a large number of them, and the tables they reference
may not exist in this environment. They are therefore parsed with regexes on the executors rather
than analysed individually. Unsupported syntax is flagged instead of parsed on a best-effort basis.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords that can appear in a select list and are not column names.
_EXPRESSION_KEYWORDS = (
    "all and as asc between by case current current_date current_timestamp desc distinct div else "
    "end exists false following from ignore ilike in is like not null or order over partition "
    "preceding range rlike row rows then true unbounded when where"
).split()

# Keywords that can follow a table name and are not aliases.
_CLAUSE_KEYWORDS = (
    "anti cluster cross distribute full group having inner join left limit natural on order right "
    "select semi sort tablesample using where window"
).split()

# The units that date functions take as their first argument.
_TIME_UNITS = (
    "year quarter month week day dayofyear hour minute second millisecond microsecond"
).split()

# Each parenthesis is tagged with its nesting depth, using these whitespace characters as bits.
_DEPTH_DIGITS = "\t\f"

_IDENTIFIER = r"(?:`[^`]++`|[\p{L}_][\p{L}\p{N}_]*+)"
_QUALIFIED_NAME = rf"{_IDENTIFIER}(?:\.{_IDENTIFIER})*+"
_WORD_START = r"(?<![\p{L}\p{N}_.`])"
_WORD_END = r"(?![\p{L}\p{N}_.`])"


def _words(*keywords: str) -> str:
    """Build a regex matching any of ``keywords``, with a first-letter lookahead to fail fast."""
    initials = "".join(sorted({keyword[0] for keyword in keywords}))
    return rf"(?i:(?=[{initials}]){_WORD_START}(?:{'|'.join(keywords)})){_WORD_END}"


# Matches from an opening parenthesis to the next closing one at the same depth.
_PARENTHESIZED = rf"\((?<depth>[{_DEPTH_DIGITS}]++)(?s:.*?) \k<depth>\)"
_STRING = r"""(['"])(?:\\.|(?!\2)[^\\])*+\2"""
_QUOTED_OR_COMMENT = rf"(?s)(`[^`]*+`)|{_STRING}|--[^\n]*+|/\*.*?\*/"

# Each subquery is replaced by a placeholder: this prefix followed by its block number.
_BLOCK_PREFIX = "_block_"
_BLOCK = rf"{_BLOCK_PREFIX}(\d++)"
_SUBQUERY = rf"(?=\(\s*+{_words('select', 'with')}){_PARENTHESIZED}"
_CTE_DEFINITION = rf"{_WORD_START}({_IDENTIFIER})\s++{_words('as')}\s++{_BLOCK}"
_WITH_CLAUSE = rf"{_words('with')}\s*+{_CTE_DEFINITION}(?:\s*+,\s*+{_CTE_DEFINITION})*+"
_STANDALONE_BLOCK = rf"(?:\A|{_words('as')})\s*+({_BLOCK})[\s;]*+\z"
_UNION = rf"{_words('union')}(?:\s*+{_words('all', 'distinct')})?"

_QUOTED_OR_PARENTHESIZED = rf"`[^`]*+`|{_PARENTHESIZED}"
_SELECT_LIST = rf"{_words('select')}((?:{_QUOTED_OR_PARENTHESIZED}|(?!{_words('from')})(?:\w++|[^()`]))*+)"
_SELECT_ITEM = rf"(?:[^(),`]++|{_QUOTED_OR_PARENTHESIZED})++"
_ALIASED_TABLE = rf"{_QUALIFIED_NAME}(?:\s++(?:{_words('as')}\s*+)?+(?!{_words(*_CLAUSE_KEYWORDS)}){_IDENTIFIER})?+"
_TABLE_LIST = (
    rf"{_words('from', 'join')}\s*+({_ALIASED_TABLE}(?:\s*+,\s*+{_ALIASED_TABLE})*+)"
)
_INSERT_COLUMNS = (
    rf"{_words('insert')}\s++\w++\s++(?i:table\s++)?+{_QUALIFIED_NAME}\s*+\(([^()]*+)\)"
)
_OPERATOR = _words(
    *(keyword for keyword in _EXPRESSION_KEYWORDS if keyword not in ("end", "null"))
)
_ITEM_ALIAS = (
    rf"(?:{_words('as')}\s*+|(?=\s)(?<=[\p{{L}}\p{{N}}_`)\]'\"])(?<!{_OPERATOR})\s++)"
    rf"(?!{_words(*_EXPRESSION_KEYWORDS)})({_IDENTIFIER})\z"
)
_NON_COLUMN_TOKEN = (
    rf"{_words('as')}\s*+\w++(?:<[^()]*>)?|{_words('interval')}[\s'\d-]++\w++"
    rf"|{_words('nulls')}(?:\s++{_words('first', 'last')})?|{_WORD_START}\w++\s*+''|::\s*+\w++"
    rf"|{_words('extract', 'timestampadd', 'timestampdiff')}\s*+\(\s*+\w++"
    rf"|{_words('trim')}\s*+\(\s*+{_words('both', 'leading', 'trailing')}"
    rf"|{_words('within')}\s++{_words('group')}|{_words('filter')}\s*+\(\s*+{_words('where')}"
    rf"|{_words(*_EXPRESSION_KEYWORDS)}"
)
_COLUMN = rf"{_WORD_START}{_QUALIFIED_NAME}(?!\s*+\()"
_STAR = rf"\A(?:{_QUALIFIED_NAME}\.)?\*\z"

_UNSUPPORTED_SYNTAX = (
    rf"{_words('with', 'lateral', 'pivot', 'unpivot', 'except', 'merge')}|->"
)
# A named window, a multi-column alias, a nested type, or a time unit that could also be a column.
_AMBIGUOUS_ITEM = (
    rf"{_words('over')}\s*+(?!\()|{_words('as')}\s*+\(|::\s*+\w++\s*+<"
    rf"|{_words('dateadd', 'date_add', 'datediff', 'date_diff', 'timediff')}"
    rf"\s*+\(\s*+{_words(*_TIME_UNITS)}"
)
# Once known keywords are stripped, an identifier directly after a value must be unknown syntax.
_UNKNOWN_KEYWORD = rf"`[^`]*+`(?!\s*+{_IDENTIFIER})|((?:`[^`]*+`|[)\]'\"]|[\p{{L}}\p{{N}}_]\s)\s*+{_IDENTIFIER})"

_JOIN_TYPES = _words(*"anti cross full inner left natural outer right semi".split())
_JOIN = rf"(?:{_JOIN_TYPES}\s++)*+{_words('join')}"
_TRAILING_CLAUSE = _words(
    *"cluster distribute group having limit order sort where window".split()
)
_JOIN_CONDITION = rf"{_words('on', 'using')}(?:{_QUOTED_OR_PARENTHESIZED}|(?!{_JOIN}|{_TRAILING_CLAUSE})(?:\w++|[^(),`]))*+"
_JOIN_CONDITION_AND_COMMA = (
    rf"(?={_words('on')}|{_words('using')}\s*+\()({_JOIN_CONDITION}),"
)
_TABLES = rf"\s*+{_ALIASED_TABLE}(?:\s*+,\s*+{_ALIASED_TABLE})*+\s*+"
_SUPPORTED_FROM_CLAUSE = (
    rf"{_words('from')}(?!\s*+{_words('values')}){_TABLES}"
    rf"(?:{_JOIN}{_TABLES}(?:{_JOIN_CONDITION})?+)*+(?:{_TRAILING_CLAUSE}|[\s;]*+\z)"
)


def _find_all(text: Column, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), group)


def _split(text: Column, pattern: str) -> Column:
    # Check for a match first, because Spark recompiles the split pattern for every row.
    return F.when(text.rlike(pattern), F.split(text, pattern)).otherwise(F.array(text))


def _last(values: Column) -> Column:
    return F.try_element_at(values, F.lit(-1))


def bare(statement: Column | str) -> Column:
    """Normalize SQL to one line, stripping comments and string contents and tagging parentheses.

    The depth markers let a regex match nested parentheses. Other patterns treat them as whitespace.
    """
    text = F.regexp_replace(
        F.regexp_replace(statement, _QUOTED_OR_COMMENT, "$1$2$2"), r"\s++", " "
    )
    text = F.regexp_replace(
        text, rf"{_words('is')} (?i:not )?(?i:distinct from){_WORD_END}", "="
    )

    def append_token(acc: Column, token: Column) -> Column:
        depth = acc["depth"] + (token == "(").cast("int")
        depth_marker = F.translate(F.bin(depth), "01", _DEPTH_DIGITS)
        tagged_token = (
            F.when(token == "(", F.concat(token, depth_marker, F.lit(" ")))
            .when(token == ")", F.concat(F.lit(" "), depth_marker, token))
            .otherwise(token)
        )
        return build_state(
            depth - (token == ")").cast("int"), F.concat(acc["text"], tagged_token)
        )

    def build_state(depth: Column, tagged_text: Column) -> Column:
        return F.struct(depth.alias("depth"), tagged_text.alias("text"))

    tokens = _find_all(text, r"[()]|(?:[^()`]++|`[^`]*+`?)++")
    return F.aggregate(tokens, build_state(F.lit(0), F.lit("")), append_token)["text"]


def extract_identifiers(text: Column) -> Column:
    """Return the identifiers in ``text`` with backticks removed."""
    return F.transform(
        _find_all(text, _IDENTIFIER), lambda name: F.btrim(name, F.lit("`"))
    )


def blocks(text: Column) -> Column:
    """Split a statement normalized by :func:`bare` into (number, selects) query blocks.

    The outer query comes first, followed by each subquery. ``selects`` holds the UNION branches,
    with subqueries replaced by placeholders. A block's number is its end position in the text, so
    a block can only reference blocks with lower numbers.
    """

    def get_block_number(subquery: Column) -> Column:
        return F.position(subquery, text) + F.length(subquery) - 1

    def build_block(block_number: Column, query: Column) -> Column:
        fragments = F.zip_with(
            _split(query, _SUBQUERY),
            _find_all(query, _SUBQUERY),
            lambda fragment, subquery: F.concat_ws(
                " ",
                fragment,
                F.concat(F.lit(_BLOCK_PREFIX), get_block_number(subquery)),
            ),
        )
        flattened = F.regexp_replace(
            F.array_join(fragments, " "), _STANDALONE_BLOCK, " SELECT * FROM $1"
        )
        return F.struct(
            block_number.alias("number"), _split(flattened, _UNION).alias("selects")
        )

    subqueries = F.transform(
        F.array_distinct(_find_all(text, f"(?=({_SUBQUERY}))", 1)),
        lambda subquery: build_block(
            get_block_number(subquery),
            F.substr(subquery, F.lit(2), F.length(subquery) - 2),
        ),
    )
    return F.concat(F.array(build_block(F.length(text) + 1, text)), subqueries)


def parse_block_number(name: Column) -> Column:
    """Return the block number if ``name`` is a subquery placeholder, otherwise null."""
    return F.when(
        name.rlike(rf"\A{_BLOCK}\z"), F.regexp_extract(name, _BLOCK, 1).try_cast("int")
    )


def named_blocks(select: Column) -> Column:
    """Return (name, number) for each CTE defined in the WITH clause."""
    return F.transform(
        _find_all(select, _CTE_DEFINITION),
        lambda definition: F.struct(
            F.lower(extract_identifiers(definition)[0]).alias("name"),
            parse_block_number(_last(extract_identifiers(definition))).alias("number"),
        ),
    )


def is_plain(select: Column) -> Column:
    """Return whether the SELECT uses only supported syntax."""

    def is_supported_item(item: Column) -> Column:
        unknown_keywords = _find_all(
            _strip_keywords(strip_alias(item)), _UNKNOWN_KEYWORD, 1
        )
        return ~item.rlike(_AMBIGUOUS_ITEM) & F.forall(
            unknown_keywords, lambda keyword: keyword == ""
        )

    clauses = strip_select_list(select)
    return (
        (F.regexp_count(select, F.lit(_words("select"))) == 1)
        & select.rlike(rf"{_SELECT_LIST}(?:{_words('from')}|\z)")
        & ~F.regexp_replace(select, _WITH_CLAUSE, "").rlike(_UNSUPPORTED_SYNTAX)
        & (clauses.rlike(_SUPPORTED_FROM_CLAUSE) | ~clauses.rlike(_words("from")))
        & F.array_min(F.transform(items(select), is_supported_item)).eqNullSafe(True)
    )


def _strip_keywords(expression: Column) -> Column:
    return F.regexp_replace(expression, _NON_COLUMN_TOKEN, " + ")


def tables(text: Column) -> Column:
    """Return (schema, table, alias) for each table referenced in a FROM or JOIN clause."""

    def parse_table_reference(reference: Column) -> Column:
        name_parts = extract_identifiers(
            F.regexp_extract(reference, _QUALIFIED_NAME, 0)
        )
        return F.struct(
            F.lower(F.try_element_at(name_parts, F.lit(-2))).alias("schema"),
            _last(name_parts).alias("table"),
            F.lower(_last(extract_identifiers(reference))).alias("alias"),
        )

    table_list = F.array_join(_find_all(text, _TABLE_LIST, 1), ",")
    return F.transform(_find_all(table_list, _ALIASED_TABLE), parse_table_reference)


def strip_select_list(select: Column) -> Column:
    """Remove the select list, where FROM can also appear inside a function call.

    A comma after a join condition is an implicit join, so it is rewritten as JOIN.
    """
    clauses = F.regexp_replace(select, _SELECT_LIST, " ")
    return F.regexp_replace(clauses, _JOIN_CONDITION_AND_COMMA, "$1 JOIN ")


def items(select: Column) -> Column:
    """Split the select list into items on top-level commas."""
    select_list = F.regexp_extract(select, _SELECT_LIST, 1)
    trim_pattern = rf"\A\s*+(?:{_words('distinct', 'all')}\s*+)?|[\s;]++\z"
    return F.transform(
        _find_all(select_list, _SELECT_ITEM),
        lambda item: F.regexp_replace(item, trim_pattern, ""),
    )


def extract_output_names(select: Column) -> Column:
    """Return the output column names, with '*' for a star and null for an unnamed expression."""

    def get_output_name(item: Column) -> Column:
        column = F.when(item.rlike(rf"\A{_QUALIFIED_NAME}\z"), item).when(
            is_star(item), "`*`"
        )
        return _last(
            extract_identifiers(
                F.coalesce(column, F.regexp_extract(item, _ITEM_ALIAS, 1))
            )
        )

    insert_columns = extract_identifiers(F.regexp_extract(select, _INSERT_COLUMNS, 1))
    return F.when(F.size(insert_columns) > 0, insert_columns).otherwise(
        F.transform(items(select), get_output_name)
    )


def strip_alias(item: Column | str) -> Column:
    """Return a select item's expression without its alias."""
    return F.trim(F.regexp_replace(item, _ITEM_ALIAS, ""))


def is_star(expression: Column) -> Column:
    """Return whether the expression is ``*`` or ``table.*``."""
    return expression.rlike(_STAR)


def extract_column_references(expression: Column) -> Column:
    """Return the column references as written, treating a star as a column named ``*``."""
    star_refs = F.array(F.replace(expression, F.lit("*"), F.lit("`*`")))
    column_refs = _find_all(_strip_keywords(expression), _COLUMN)
    return F.when(is_star(expression), star_refs).otherwise(column_refs)
