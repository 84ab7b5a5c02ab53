"""Tests for the concept hierarchy, using a synthetic vocabulary and hand-computed results."""

from chartloom.vocabulary.jobs import concept_hierarchy
from tests.support import make_reference_file_rows, collect_row_counts


def test_clinical_concept_path_follows_lowest_parent_id(spark, source_of):
    concepts = [
        "1,Body,Metadata",
        "2,Eye,Condition",
        "3,Lens,Condition",
        "4,Cataract,Condition",
    ]
    concepts += [
        "4,Repeated,Drug",
        "5,Hen,Procedure",
        "6,Egg,Procedure",
        "7,Agent,Drug",
    ]
    relationships = [
        "2,1,Is a,",
        "4,3,Is a,",
        "4,2,Is a,",
        "3,1,Is a,D",
        "5,6,Is a,",
        "6,5,Is a,",
    ]
    files = {
        "concept": ["concept_id,concept_name,domain_id", *concepts, "8,Drops,Drug"],
        "concept_relationship": [
            "concept_id_1,concept_id_2,relationship_id,invalid_reason"
        ],
        "concept_ancestor": [
            "ancestor_concept_id,descendant_concept_id,min_levels_of_separation"
        ],
    }
    files["concept_relationship"] += relationships
    files["concept_ancestor"] += ["7,8,1", "1,8,2"]
    lines = [
        line
        for name in files
        for line in make_reference_file_rows(f"vocab/{name}.csv", *files[name])
    ]
    expected = [
        (2, "Eye", "Condition", 1, 1, 1, "Body > Eye"),
        (3, "Lens", "Condition", None, 3, 0, "Lens"),
        (4, "Cataract", "Condition", 2, 1, 2, "Body > Eye > Cataract"),
        (5, "Hen", "Procedure", 6, None, None, None),
        (6, "Egg", "Procedure", 5, None, None, None),
        (7, "Agent", "Drug", None, 7, 0, "Agent"),
        (8, "Drops", "Drug", 7, 7, 1, "Agent > Drops"),
    ]
    hierarchy_df = concept_hierarchy(spark, source_of(reference_files=lines))
    assert collect_row_counts(hierarchy_df) == dict.fromkeys(expected, 1)
