"""Operators that turn crawled pages, documents and chat logs into language-model training data.

`waypost.llm.jobs` applies them to stored tables. The rest of the library does not depend on this
package.
"""
