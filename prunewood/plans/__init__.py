"""Selection searches, end-to-end jobs and the table-level queries built on them.

* ``rfe``     recursive feature elimination on forest importances or a statistic
* ``sfs``     greedy forward selection on cross-validated F1 or a statistic
* ``jobs``    the two selection jobs: validate, split, search, write reports, table, model
* ``queries`` one function per named query, each taking a session and a data folder
"""
