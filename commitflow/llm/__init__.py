"""Training-data operators: cleaning, deduplicating, mixing and tokenizing text corpora on Spark.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies them
to whole tables with routine parameters.  Operators read only the columns they name, so
further columns of any name do no harm, and they return a key with their own results.
"""
