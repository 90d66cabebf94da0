"""Preparation of text corpora for language-model training.

Every operator takes and returns DataFrames and runs on whole tables and whole texts.
``queries`` holds ready-made jobs over a folder of Parquet tables.
"""

from vitrine.functions.shipping import ship_by_value

ship_by_value(__name__)
