"""Correspondence between the two country code lists used by the feed.

Actor geography carries FIPS 10-4 two-letter codes; coded actor nationality
carries ISO 3166-1 alpha-3 codes. The table below pairs them for sovereign
states and territories that appear in news coverage, in FIPS order. The
Philippines have two rows, as the feed also writes them as PH.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# FIPS 10-4 code, ISO 3166-1 alpha-3 code of the same country.
FIPS_TO_ISO3 = """
AC ATG
AE ARE
AF AFG
AG DZA
AJ AZE
AL ALB
AM ARM
AN AND
AO AGO
AQ ASM
AR ARG
AS AUS
AU AUT
BA BHR
BB BRB
BC BWA
BD BMU
BE BEL
BF BHS
BG BGD
BH BLZ
BK BIH
BL BOL
BM MMR
BN BEN
BO BLR
BP SLB
BR BRA
BT BTN
BU BGR
BX BRN
BY BDI
CA CAN
CB KHM
CD TCD
CE LKA
CF COG
CG COD
CH CHN
CI CHL
CM CMR
CN COM
CO COL
CS CRI
CT CAF
CU CUB
CV CPV
CY CYP
DA DNK
DJ DJI
DO DMA
DR DOM
EC ECU
EG EGY
EI IRL
EK GNQ
EN EST
ER ERI
ES SLV
ET ETH
EZ CZE
FI FIN
FJ FJI
FM FSM
FO FRO
FR FRA
GA GMB
GB GAB
GG GEO
GH GHA
GI GIB
GJ GRD
GL GRL
GM DEU
GR GRC
GT GTM
GV GIN
GY GUY
GZ PSE
HA HTI
HK HKG
HO HND
HR HRV
HU HUN
IC ISL
ID IDN
IN IND
IR IRN
IS ISR
IT ITA
IV CIV
IZ IRQ
JA JPN
JM JAM
JO JOR
KE KEN
KG KGZ
KN PRK
KR KIR
KS KOR
KU KWT
KV XKX
KZ KAZ
LA LAO
LE LBN
LG LVA
LH LTU
LI LBR
LO SVK
LS LIE
LT LSO
LU LUX
LY LBY
MA MDG
MC MAC
MD MDA
MG MNG
MI MWI
MJ MNE
MK MKD
ML MLI
MN MCO
MO MAR
MP MUS
MR MRT
MT MLT
MU OMN
MV MDV
MX MEX
MY MYS
MZ MOZ
NG NER
NH VUT
NI NGA
NL NLD
NO NOR
NP NPL
NR NRU
NS SUR
NU NIC
NZ NZL
OD SSD
PA PRY
PE PER
PH PHL
PK PAK
PL POL
PM PAN
PO PRT
PP PNG
PS PLW
PU GNB
QA QAT
RI SRB
RM MHL
RO ROU
RP PHL
RQ PRI
RS RUS
RW RWA
SA SAU
SC KNA
SE SYC
SF ZAF
SG SEN
SI SVN
SL SLE
SM SMR
SN SGP
SO SOM
SP ESP
ST LCA
SU SDN
SW SWE
SY SYR
SZ CHE
TD TTO
TH THA
TI TJK
TN TON
TO TGO
TP STP
TS TUN
TT TLS
TU TUR
TV TUV
TW TWN
TX TKM
TZ TZA
UG UGA
UK GBR
UP UKR
US USA
UV BFA
UY URY
UZ UZB
VC VCT
VE VEN
VM VNM
VT VAT
WA NAM
WE PSE
WI ESH
WS WSM
WZ SWZ
YM YEM
ZA ZMB
ZI ZWE
"""


def code_pairs() -> list[tuple[str, str]]:
    return [tuple(line.split()) for line in FIPS_TO_ISO3.strip().splitlines()]


def country_code_table(spark: SparkSession) -> DataFrame:
    """The correspondence as a small DataFrame (fips, iso3); its size is fixed by the table."""
    return spark.createDataFrame(code_pairs(), "fips string, iso3 string")
