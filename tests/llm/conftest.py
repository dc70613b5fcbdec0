import pytest
from trendlearn.llm.tables import read_table
