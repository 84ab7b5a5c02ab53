"""Schemas of the nine standard vocabulary tables, using CDM 5.4 column names."""

from chartloom.model.layout import TableSchema

_VALIDITY_COLUMNS = "valid_start_date* valid_end_date* invalid_reason"

CONCEPT = TableSchema.of(
    "concept",
    f"""concept_id* concept_name* domain_id* vocabulary_id* concept_class_id* standard_concept
    concept_code* {_VALIDITY_COLUMNS}""",
    lengths={"concept_code": 50},
)
VOCABULARY = TableSchema.of(
    "vocabulary",
    """vocabulary_id* vocabulary_name* vocabulary_reference vocabulary_version
    vocabulary_concept_id*""",
    lengths={"vocabulary_version": 255},
)
DOMAIN = TableSchema.of("domain", "domain_id* domain_name* domain_concept_id*")
CONCEPT_CLASS = TableSchema.of(
    "concept_class", "concept_class_id* concept_class_name* concept_class_concept_id*"
)
RELATIONSHIP = TableSchema.of(
    "relationship",
    """relationship_id* relationship_name* is_hierarchical* defines_ancestry*
    reverse_relationship_id* relationship_concept_id*""",
)
CONCEPT_SYNONYM = TableSchema.of(
    "concept_synonym",
    "concept_id* concept_synonym_name* language_concept_id*",
    lengths={"concept_synonym_name": 1000},
)
CONCEPT_RELATIONSHIP = TableSchema.of(
    "concept_relationship",
    f"concept_id_1* concept_id_2* relationship_id* {_VALIDITY_COLUMNS}",
)
DRUG_STRENGTH = TableSchema.of(
    "drug_strength",
    f"""drug_concept_id* ingredient_concept_id* amount_value amount_unit_concept_id
    numerator_value numerator_unit_concept_id denominator_value denominator_unit_concept_id
    box_size {_VALIDITY_COLUMNS}""",
)
CONCEPT_ANCESTOR = TableSchema.of(
    "concept_ancestor",
    """ancestor_concept_id* descendant_concept_id* min_levels_of_separation*
    max_levels_of_separation*""",
)

VOCABULARY_TABLES = {
    schema.name: schema
    for schema in (
        CONCEPT,
        VOCABULARY,
        DOMAIN,
        CONCEPT_CLASS,
        RELATIONSHIP,
        CONCEPT_SYNONYM,
        CONCEPT_RELATIONSHIP,
        DRUG_STRENGTH,
        CONCEPT_ANCESTOR,
    )
}
