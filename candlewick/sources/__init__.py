"""Readers and writers: folders of files, price files, workbooks, statements and stored tables."""
