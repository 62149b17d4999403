"""DuckDB SQL equivalents of the parsing and arithmetic rules, used by the reference queries.

Each `*_sql` module is a plain SQL reference implementation of the corresponding jobs and is not
designed to scale. The tests compare the two.
"""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def quoted_list(values) -> str:
    return ", ".join(f"'{value}'" for value in values)


def render_each(template: str, names, separator: str = ", ") -> str:
    """Render the template for each name, with `@` as the placeholder, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def union_all(template: str, names) -> str:
    return render_each(template, names, "\nUNION ALL ")


def names_table(column: str, names) -> str:
    """Build a subquery with one row per name, so names with no values still get a row."""
    return f"(SELECT unnest([{quoted_list(names)}]) AS {column})"


def finite_or_null(number: str) -> str:
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def normalize(text: str) -> str:
    return f"lower({strip(text)})"


def parse_decimal(text: str) -> str:
    digits = f"regexp_extract({text}, '^{_WHITESPACE_PATTERN}*({_DECIMAL_PATTERN}){_WHITESPACE_PATTERN}*$', 1)"
    return finite_or_null(f"try_cast({digits} AS DOUBLE)")


def parse_percent(text: str) -> str:
    return parse_decimal(f"replace({text}, '%', '')")


def first_digits(text: str) -> str:
    return f"try_cast(regexp_extract({text}, '[0-9]+') AS INTEGER)"


def month(text: str) -> str:
    parsed = f"try_strptime({text}, '%b-%y')::DATE"
    return f"CASE WHEN regexp_full_match({text}, '[A-Za-z]{{3}}-[0-9]{{2}}') THEN {parsed} END"


def quantile(value: str, numerator: int, denominator: int) -> str:
    """Build an interpolated quantile aggregate, using integer arithmetic for its position."""
    values = f"list({value} ORDER BY {value} NULLS LAST)"
    scaled_index = f"((count({value}) - 1) * {numerator})"
    lower = f"{values}[{scaled_index} // {denominator} + 1]"
    upper = f"{values}[({scaled_index} + {denominator - 1}) // {denominator} + 1]"
    return f"({lower} + ({upper} - {lower}) * ({scaled_index} % {denominator}) / {denominator})"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def rounded_percent(part: str, total: str) -> str:
    return f"round_even(10000 * {part} / {total}, 0) / 100"


def roc_auc(scores_query: str, by: str) -> str:
    """Build a query for n, positives and mid-rank roc_auc per group, from label and score."""
    return f"""
    SELECT {by}, count(*) AS n, sum(label)::BIGINT AS positives,
        (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2)
            / nullif(sum(label) * sum(1 - label), 0) AS roc_auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {by} ORDER BY score)
            + (count(*) OVER (PARTITION BY {by}, score) - 1) / 2 AS mid_rank
        FROM ({scores_query}))
    GROUP BY {by}"""
