"""Text operators for building language-model training corpora.

Each module holds one operator over DataFrames of documents, pages or
conversations; ``jobs`` applies them to a folder of tables.
"""
