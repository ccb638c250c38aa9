"""Reusable DataFrame operators.

``stats`` (whole-column statistics), ``profile``, ``impute``, ``encode``,
``aggregate``, ``joins``, ``ranking`` (bucketed running totals), ``evaluate``
(exact ROC AUC), ``sampling``, ``selection``, ``reduce`` (PCA) and ``models``.
"""
