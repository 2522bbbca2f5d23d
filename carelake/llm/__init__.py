"""Operators that turn raw documents and web pages into language-model training text.

Every operator takes DataFrames and works on whole texts of any length. A NULL
text counts as empty, other columns pass through unread, and nothing here
collects documents, pairs or groups to the driver.
"""
