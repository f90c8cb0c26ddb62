"""Metric ids reported by genset controllers."""

RUN_BEGIN = "g01opetb"
RUN_END = "g01opete"

CURRENT_A = "g01eleia"
CURRENT_B = "g01eleib"
CURRENT_C = "g01eleic"
VOLTAGE = "g01elevab"
POWER = "g01eles"
SPEED = "g01elef"

WATER_TEMPERATURE = "g01envtw"
OIL_PRESSURE_FLAG = "g01envpo"
OXYGEN = "g01envo2"
HYDROGEN_SULPHIDE = "g01envh2s"

RUN_TIMES = (RUN_BEGIN, RUN_END)
TIMES_AND_FLAGS = (*RUN_TIMES, OIL_PRESSURE_FLAG)
PHASE_CURRENTS = (CURRENT_A, CURRENT_B, CURRENT_C)

# Element order of the feature vector. Speed comes before power, unlike in the wide table.
FEATURES = (*PHASE_CURRENTS, VOLTAGE, SPEED, POWER)
