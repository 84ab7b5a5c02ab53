"""Concept IDs and domain names that the ETL writes as constants."""

NO_MATCH = 0
EHR_RECORD = 32817

MALE = 8507
FEMALE = 8532
UNKNOWN_GENDER = 8551

# Visit concepts follow this hospital's historical CDM coding. The standard vocabulary defines 9201
# as "Inpatient Visit" and 9202 as "Outpatient Visit"; swap the two to follow it instead.
OUTPATIENT_VISIT = 9201
INPATIENT_VISIT = 9202
EMERGENCY_VISIT = 9203

PRIMARY_DIAGNOSIS = 32902
SECONDARY_DIAGNOSIS = 32908

KOREAN_WON = 44818598

CLINICAL_NOTE = 706391
UTF8_ENCODING = 32678
KOREAN_LANGUAGE = 4175771

CDM_VERSION = 756265

CONDITION = "Condition"
DRUG = "Drug"
PROCEDURE = "Procedure"
DEVICE = "Device"
MEASUREMENT = "Measurement"
OBSERVATION = "Observation"

# Domains that a charge line can be routed to.
LINE_DOMAINS = (DRUG, PROCEDURE, DEVICE, MEASUREMENT, OBSERVATION)
