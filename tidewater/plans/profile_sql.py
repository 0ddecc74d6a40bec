"""Plain SQL over the raw tables stating their column profile."""

_TEXT = {
    "bike_shops": "shop_name location file_name",
    "bike_products": "brand model frame wheel_size file_name",
    "shop_orders": "file_name",
    "bike_changes": "statement_id op brand model frame frame_size wheel_size number_of_gears",
    "landing_csv": "file_path line",
    "landing_json": "file_path doc",
}
_OTHER = {
    "bike_shops": "shop_id loaded_at",
    "bike_products": "product_id price loaded_at",
    "shop_orders": "order_id order_date product_id quantity shop_id loaded_at",
    "bike_changes": "change_id version committed_at bike_id price captured_at",
    "landing_csv": "line_no file_modified",
    "landing_json": "doc_no file_modified",
}


def _column(table: str, name: str, text: bool) -> str:
    padded, longest = (f"count(*) FILTER ({name} LIKE ' %' OR {name} LIKE '% ')", f"max(length({name}))") if text else ("NULL", "NULL")
    return f"SELECT '{table}', '{name}', count(*), count(*) - count({name}), count(DISTINCT {name}), {padded}, {longest} FROM {table}"


RAW_COLUMN_PROFILE_SQL = "\nUNION ALL ".join(
    _column(table, name, columns is _TEXT) for columns in (_TEXT, _OTHER) for table, names in columns.items() for name in names.split()
)
