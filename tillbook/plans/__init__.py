"""Runnable jobs: each takes a session and a data folder, and returns its result as a DataFrame.

``data_dir`` is one or more folders (see ``Tables``). Jobs that write take ``out_dir`` and publish
a new version there (see ``Release``). The adjacent ``sql/`` folder has plain SQL equivalents.
"""
