"""Reference SQL (DuckDB dialect) for the cleaning jobs, written independently of the operators."""

# White space as Python splits it: ASCII controls, U+001C..U+001F and the Unicode spaces.
_WS = ("[\\t\\n\\x0b\\x0c\\r \\x1c-\\x1f\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}"
       "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+")


def _clean(expr: str) -> str:
    return (f"trim(regexp_replace(regexp_replace(replace({expr}, '\"', '\\\"'), '{_WS}', ' ', 'g'),"
            f" '<[^>]+>', '', 'g'), ' ')")


CLEAN_TEXT = f"""
SELECT value_id, {_clean('value_text')} AS cleaned FROM product_values
WHERE backend_type IN ('text', 'varchar') AND value_text IS NOT NULL"""

CLEAN_PAGE_HTML = f"SELECT page_id, {_clean('html')} AS cleaned FROM pages"
