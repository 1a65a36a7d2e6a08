"""Text corpus preparation for language model training: filtering, deduplication, cleaning, counting and mixing.

Operators take a DataFrame with a `text` column, plus `doc_id` if they compare documents. Operators that annotate rows
return each input row exactly once and preserve its columns, except that output columns overwrite input columns of the
same name. Operators that build a new table ignore extra columns. Empty input produces an empty result.
"""
