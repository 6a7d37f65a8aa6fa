"""Lookup vocabularies shared by the cleaning functions.

The values below must equal the election sources' own spellings, so they are
written out plainly, in the order the sources define them.
"""

# Text that the raw files use for a missing value (compared exactly).
NULL_TOKENS = ("", "NA", "N/A", "NULL", "nan", "None")

# Raw results-file header -> bronze column name. Headers not listed become
# lower case with spaces as underscores.
RESULT_HEADER_ALIASES = {
    "DelimID": "delim_id",
    "Candidate": "candidate_name",
    "Vote_Share_Percentage": "vote_share",
}

# Raw party spelling (after stripping white space) -> canonical party code.
# Matching is exact and case-sensitive; other spellings pass through.
PARTY_CODES = {
    "B.J.P": "BJP", "B.J.P.": "BJP", "Bharatiya Janata Party": "BJP",
    "BHARATIYA JANATA PARTY": "BJP",
    "I.N.C": "INC", "I.N.C.": "INC", "Indian National Congress": "INC",
    "INDIAN NATIONAL CONGRESS": "INC",
    "Aam Aadmi Party": "AAP", "AAM AADMI PARTY": "AAP",
    "B.S.P": "BSP", "B.S.P.": "BSP", "Bahujan Samaj Party": "BSP",
    "S.P": "SP", "S.P.": "SP", "Samajwadi Party": "SP",
    "CPI(M)": "CPIM", "CPM": "CPIM", "C.P.I.(M)": "CPIM",
    "Communist Party of India (Marxist)": "CPIM",
    "C.P.I.": "CPI", "Communist Party of India": "CPI",
    "N.C.P": "NCP", "N.C.P.": "NCP", "Nationalist Congress Party": "NCP",
    "T.M.C": "TMC", "T.M.C.": "TMC", "AITC": "TMC", "All India Trinamool Congress": "TMC",
    "IND": "IND", "Independent": "IND", "INDEPENDENT": "IND", "Ind.": "IND",
    "NOTA": "NOTA", "None of the Above": "NOTA",
}

# Title-cased state spelling -> canonical state name; other names pass through.
STATE_NAMES = {
    "Orissa": "Odisha",
    "Nct Of Delhi": "Delhi",
    "Delhi": "Delhi",
    "Uttaranchal": "Uttarakhand",
    "Pondicherry": "Puducherry",
    "Jammu & Kashmir": "Jammu And Kashmir",
    "Andaman & Nicobar Island": "Andaman And Nicobar Islands",
    "Andaman And Nicobar Island": "Andaman And Nicobar Islands",
    "Dadra & Nagar Haveli": "Dadra And Nagar Haveli",
    "Daman & Diu": "Daman And Diu",
}

# Education buckets: the first key found as a substring of the stripped,
# lower-cased text picks the bucket. Order is precedence.
EDUCATION_KEYS = (
    ("post graduate", "Post Graduate"), ("post-graduate", "Post Graduate"),
    ("postgraduate", "Post Graduate"), ("pg", "Post Graduate"), ("m.a", "Post Graduate"),
    ("m.sc", "Post Graduate"), ("m.com", "Post Graduate"), ("mba", "Post Graduate"),
    ("m.b.a", "Post Graduate"), ("m.tech", "Post Graduate"),
    ("phd", "Doctorate"), ("ph.d", "Doctorate"), ("doctorate", "Doctorate"),
    ("graduate", "Graduate"), ("b.a", "Graduate"), ("b.sc", "Graduate"), ("b.com", "Graduate"),
    ("b.tech", "Graduate"), ("b.e", "Graduate"), ("llb", "Graduate"), ("l.l.b", "Graduate"),
    ("b.ed", "Graduate"),
    ("12th pass", "12th Pass"), ("intermediate", "12th Pass"), ("higher secondary", "12th Pass"),
    ("hsc", "12th Pass"), ("10+2", "12th Pass"),
    ("10th pass", "10th Pass"), ("matriculate", "10th Pass"), ("sslc", "10th Pass"),
    ("secondary", "10th Pass"), ("high school", "10th Pass"),
    ("8th pass", "Below 10th"), ("5th pass", "Below 10th"),
    ("illiterate", "Illiterate"), ("not literate", "Illiterate"),
    ("others", "Others"), ("other", "Others"),
)
EDUCATION_DEFAULT = "Others"

# Census headers (hierarchical abstract and flat district tables) -> bronze
# column. A header not listed is dropped; the leftmost of two headers that
# map to one column wins.
CENSUS_HEADER_ALIASES = {
    "State Code": "state_code", "State code": "state_code", "state_code": "state_code",
    "District Code": "district_code", "District code": "district_code",
    "district_code": "district_code",
    "State Name": "state_name", "State/UT": "state_name", "state_name": "state_name",
    "District Name": "district_name", "district_name": "district_name",
    "State": "state_code", "District": "district_code", "Level": "level", "Name": "name_raw",
    "Total Population": "total_population", "Total_Population": "total_population",
    "TOT_P": "total_population", "Population": "total_population",
    "Total population Person": "total_population",
    "TOT_M": "male_population", "Male Population": "male_population",
    "Male_Population": "male_population", "Total population Male": "male_population",
    "TOT_F": "female_population", "Female Population": "female_population",
    "Female_Population": "female_population", "Total population Female": "female_population",
    "Literate Population": "total_literate", "Literate_Population": "total_literate",
    "P_LIT": "total_literate", "Literate Person": "total_literate",
    "M_LIT": "male_literate", "Literate Male": "male_literate",
    "F_LIT": "female_literate", "Literate Female": "female_literate",
    "SC Population": "sc_population", "SC_Population": "sc_population", "P_SC": "sc_population",
    "ST Population": "st_population", "ST_Population": "st_population", "P_ST": "st_population",
    "Total Workers": "total_workers", "Total_Workers": "total_workers",
    "TOT_WORK_P": "total_workers", "Main Workers": "total_workers",
}

# Census district names that are summary lines, matched as prefixes of the
# stripped, lower-cased name.
CENSUS_SUMMARY_PREFIXES = ("total", "india", "state", "all district")

# Affidavit headers (files, workbooks, crawled tables) -> bronze column.
AFFIDAVIT_HEADER_ALIASES = {
    "Candidate": "candidate_name", "candidate": "candidate_name", "Name": "candidate_name",
    "Constituency": "constituency_name", "constituency": "constituency_name",
    "State": "state_name", "state": "state_name",
    "Party": "party", "party": "party",
    "Criminal Cases": "criminal_cases", "criminal_cases": "criminal_cases",
    "Criminal\nCases": "criminal_cases",
    "Serious Criminal Cases": "serious_criminal_cases",
    "Education": "education", "education": "education",
    "Total Assets": "total_assets", "total_assets": "total_assets",
    "Liabilities": "total_liabilities", "Total Liabilities": "total_liabilities",
    "total_liabilities": "total_liabilities",
}

# Link marker of constituency pages on an affidavit index page.
CONSTITUENCY_LINK_MARKER = "index.php?action=show_candidates&constituency_id="

# Crorepati threshold: declared assets above one crore rupees.
CROREPATI_ASSETS = 10_000_000
