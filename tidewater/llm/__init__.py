"""Preparation of text corpora for training language models.

Each module holds one operation on a table of documents, and the job that
applies it to a folder of tables. Nothing else in the library imports this
package.
"""
