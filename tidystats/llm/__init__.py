"""Training-corpus operators over tables of documents.

Each module holds one operator: a function from a DataFrame of documents to a
DataFrame of results. ``queries`` applies them to a folder of tables.
"""
