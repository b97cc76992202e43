"""Operators for preparing language-model training data: deduplication, language
identification, quality scoring, mixing, tokenisation, archive audits and exact
vector search.  Each module holds one operator and the query that applies it to
a folder of tables."""
