import pytest

from pairsift.sources.header import Domain, Header, HeaderError, read_attributes
from pairsift.sources.tables import read_header
from pairsift.spec import FeatureSpec, column_name
from tests import odd_data
from tests.support import assert_rows_equal


def test_parses_every_line_containing_attribute_keyword(spark, tmp_path):
    lines = [
        "@relation r",
        " \t@attribute  first-1 real",
        "@ATTRIBUTE ignored real",
        "% this @attribute counts",
        "",
        "@attribute",
        "@attribute `quoted' {a}\r",
        "@attribute first-1",
    ]
    (tmp_path / "header").write_text("\n".join(lines))
    attributes_df = read_attributes(spark, str(tmp_path / "header")).select(
        "pos", "line_no", "attr_name"
    )
    assert_rows_equal(
        attributes_df,
        [
            (1, 2, "first-1"),
            (2, 4, "this"),
            (3, 6, None),
            (4, 7, "`quoted'"),
            (5, 8, "first-1"),
        ],
    )


def test_header_from_file_matches_header_from_table(spark, odd_tables, tmp_path):
    (tmp_path / "header").write_text("\r\n".join(odd_data.HEADER))
    header = Header.from_file(spark, str(tmp_path / "header"))
    assert header == read_header(spark, odd_tables)
    assert [attribute.name for attribute in header.features.nominal] == [
        "PredSS_r1_4",
        "PredSS_r2_-1",
    ]
    with pytest.raises(HeaderError, match="no attribute named 'Class'"):
        header["Class"]


def test_rejects_header_directory_with_multiple_files(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text(f"@attribute {name} real")
    with pytest.raises(HeaderError, match="expected one file"):
        Header.from_file(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("text", "domain"),
    [
        (" { a , B,c }\t", Domain("members", members=("a", "B", "c"))),
        ("integer[ -1,+2 ]", Domain("integer", low=-1, high=2)),
        ("\treal [.5, 1e1] ", Domain("real", low=0.5, high=10)),
        ("real", Domain("any")),
        ("real [low, 1]", Domain("any")),
    ],
)
def test_parses_domain_declarations(text, domain):
    assert Domain.declared_as(text) == domain


def test_sanitized_column_names_need_no_quoting():
    assert [column_name(name) for name in ("PSSM_r2_-1_L", "odd.`name`")] == [
        "pssm_r2_m1_l",
        "odd__name_",
    ]


@pytest.mark.parametrize(
    ("attributes", "categorical"),
    [
        ((), ()),
        (("a",), ("b",)),
        (("a", "A"), ()),
        (("a", "class"), ()),
        (("Label",), ()),
    ],
)
def test_rejects_invalid_feature_specs(attributes, categorical):
    with pytest.raises(ValueError):
        FeatureSpec(attributes, categorical)
