"""Record layouts of the STDF V4 tester-log format (published specification).

Each record type is (REC_TYP, REC_SUB) and a list of fields in file order.
Field types: U1 U2 U4 U8 unsigned, I1 I2 I4 I8 signed, R4 R8 floats, B1 one
byte of flags, C1 one character, N1 a nibble, Cn/Sn text with a 1/2-byte
length, Bn bytes with a 1-byte length, Dn bits with a 2-byte bit count, Vn a
typed value.  ``k*X`` is an array of X whose length is the named earlier
field.  Record types without a layout keep their raw body.
"""

from __future__ import annotations

# (type, subtype) -> record name, for the 32 record types of STDF V4.
RECORD_NAMES = {
    (0, 10): "FAR", (0, 20): "ATR", (0, 30): "VUR",
    (1, 10): "MIR", (1, 20): "MRR", (1, 30): "PCR", (1, 40): "HBR", (1, 50): "SBR",
    (1, 60): "PMR", (1, 62): "PGR", (1, 63): "PLR", (1, 70): "RDR", (1, 80): "SDR",
    (1, 90): "PSR", (1, 91): "NMR", (1, 92): "CNR", (1, 93): "SSR", (1, 94): "CDR",
    (2, 10): "WIR", (2, 20): "WRR", (2, 30): "WCR",
    (5, 10): "PIR", (5, 20): "PRR",
    (10, 30): "TSR",
    (15, 10): "PTR", (15, 15): "MPR", (15, 20): "FTR", (15, 30): "STR",
    (20, 10): "BPS", (20, 20): "EPS",
    (50, 10): "GDR", (50, 30): "DTR",
}

RECORD_CODES = {name: code for code, name in RECORD_NAMES.items()}

# Field layouts of the record types decoded into typed tables.
LAYOUTS = {
    "FAR": [("CPU_TYPE", "U1"), ("STDF_VER", "U1")],
    "ATR": [("MOD_TIM", "U4"), ("CMD_LINE", "Cn")],
    "VUR": [("UPD_NAM", "Cn")],
    "MIR": [("SETUP_T", "U4"), ("START_T", "U4"), ("STAT_NUM", "U1"), ("MODE_COD", "C1"), ("RTST_COD", "C1"),
            ("PROT_COD", "C1"), ("BURN_TIM", "U2"), ("CMOD_COD", "C1"), ("LOT_ID", "Cn"), ("PART_TYP", "Cn"),
            ("NODE_NAM", "Cn"), ("TSTR_TYP", "Cn"), ("JOB_NAM", "Cn"), ("JOB_REV", "Cn"), ("SBLOT_ID", "Cn"),
            ("OPER_NAM", "Cn"), ("EXEC_TYP", "Cn"), ("EXEC_VER", "Cn"), ("TEST_COD", "Cn"), ("TST_TEMP", "Cn"),
            ("USER_TXT", "Cn"), ("AUX_FILE", "Cn"), ("PKG_TYP", "Cn"), ("FAMLY_ID", "Cn"), ("DATE_COD", "Cn"),
            ("FACIL_ID", "Cn"), ("FLOOR_ID", "Cn"), ("PROC_ID", "Cn"), ("OPER_FRQ", "Cn"), ("SPEC_NAM", "Cn"),
            ("SPEC_VER", "Cn"), ("FLOW_ID", "Cn"), ("SETUP_ID", "Cn"), ("DSGN_REV", "Cn"), ("ENG_ID", "Cn"),
            ("ROM_COD", "Cn"), ("SERL_NUM", "Cn"), ("SUPR_NAM", "Cn")],
    "MRR": [("FINISH_T", "U4"), ("DISP_COD", "C1"), ("USR_DESC", "Cn"), ("EXC_DESC", "Cn")],
    "PCR": [("HEAD_NUM", "U1"), ("SITE_NUM", "U1"), ("PART_CNT", "U4"), ("RTST_CNT", "U4"), ("ABRT_CNT", "U4"),
            ("GOOD_CNT", "U4"), ("FUNC_CNT", "U4")],
    "HBR": [("HEAD_NUM", "U1"), ("SITE_NUM", "U1"), ("HBIN_NUM", "U2"), ("HBIN_CNT", "U4"), ("HBIN_PF", "C1"),
            ("HBIN_NAM", "Cn")],
    "SBR": [("HEAD_NUM", "U1"), ("SITE_NUM", "U1"), ("SBIN_NUM", "U2"), ("SBIN_CNT", "U4"), ("SBIN_PF", "C1"),
            ("SBIN_NAM", "Cn")],
    "PMR": [("PMR_INDX", "U2"), ("CHAN_TYP", "U2"), ("CHAN_NAM", "Cn"), ("PHY_NAM", "Cn"), ("LOG_NAM", "Cn"),
            ("HEAD_NUM", "U1"), ("SITE_NUM", "U1")],
    "PGR": [("GRP_INDX", "U2"), ("GRP_NAM", "Cn"), ("INDX_CNT", "U2"), ("PMR_INDX", "INDX_CNT*U2")],
    "PLR": [("GRP_CNT", "U2"), ("GRP_INDX", "GRP_CNT*U2"), ("GRP_MODE", "GRP_CNT*U2"), ("GRP_RADX", "GRP_CNT*U1"),
            ("PGM_CHAR", "GRP_CNT*Cn"), ("RTN_CHAR", "GRP_CNT*Cn"), ("PGM_CHAL", "GRP_CNT*Cn"),
            ("RTN_CHAL", "GRP_CNT*Cn")],
    "RDR": [("NUM_BINS", "U2"), ("RTST_BIN", "NUM_BINS*U2")],
    "SDR": [("HEAD_NUM", "U1"), ("SITE_GRP", "U1"), ("SITE_CNT", "U1"), ("SITE_NUM", "SITE_CNT*U1"),
            ("HAND_TYP", "Cn"), ("HAND_ID", "Cn"), ("CARD_TYP", "Cn"), ("CARD_ID", "Cn"), ("LOAD_TYP", "Cn"),
            ("LOAD_ID", "Cn"), ("DIB_TYP", "Cn"), ("DIB_ID", "Cn"), ("CABL_TYP", "Cn"), ("CABL_ID", "Cn"),
            ("CONT_TYP", "Cn"), ("CONT_ID", "Cn"), ("LASR_TYP", "Cn"), ("LASR_ID", "Cn"), ("EXTR_TYP", "Cn"),
            ("EXTR_ID", "Cn")],
    # Scan records of the 2007 extension.
    "PSR": [("CONT_FLG", "B1"), ("PSR_INDX", "U2"), ("PSR_NAM", "Cn"), ("OPT_FLG", "B1"), ("TOTP_CNT", "U2"),
            ("LOCP_CNT", "U2"), ("PAT_BGN", "LOCP_CNT*U8"), ("PAT_END", "LOCP_CNT*U8"), ("PAT_FILE", "LOCP_CNT*Cn"),
            ("PAT_LBL", "LOCP_CNT*Cn"), ("FILE_UID", "LOCP_CNT*Cn"), ("ATPG_DSC", "LOCP_CNT*Cn"),
            ("SRC_ID", "LOCP_CNT*Cn")],
    "NMR": [("CONT_FLG", "B1"), ("NMR_INDX", "U2"), ("TOTM_CNT", "U2"), ("LOCM_CNT", "U2"),
            ("PMR_INDX", "LOCM_CNT*U2"), ("ATPG_NAM", "LOCM_CNT*Cn")],
    "CNR": [("CHN_NUM", "U2"), ("BIT_POS", "U4"), ("CELL_NAM", "Sn")],
    "SSR": [("SSR_NAM", "Cn"), ("CHN_CNT", "U2"), ("CHN_LIST", "CHN_CNT*U2")],
    "CDR": [("CONT_FLG", "B1"), ("CDR_INDX", "U2"), ("CHN_NAM", "Cn"), ("CHN_LEN", "U4"), ("SIN_PIN", "U2"),
            ("SOUT_PIN", "U2"), ("MSTR_CNT", "U1"), ("M_CLKS", "MSTR_CNT*U2"), ("SLAV_CNT", "U1"),
            ("S_CLKS", "SLAV_CNT*U2"), ("INV_VAL", "U1"), ("LST_CNT", "U2"), ("CELL_LST", "LST_CNT*Sn")],
    "WIR": [("HEAD_NUM", "U1"), ("SITE_GRP", "U1"), ("START_T", "U4"), ("WAFER_ID", "Cn")],
    "WRR": [("HEAD_NUM", "U1"), ("SITE_GRP", "U1"), ("FINISH_T", "U4"), ("PART_CNT", "U4"), ("RTST_CNT", "U4"),
            ("ABRT_CNT", "U4"), ("GOOD_CNT", "U4"), ("FUNC_CNT", "U4"), ("WAFER_ID", "Cn"), ("FABWF_ID", "Cn"),
            ("FRAME_ID", "Cn"), ("MASK_ID", "Cn"), ("USR_DESC", "Cn"), ("EXC_DESC", "Cn")],
    "WCR": [("WAFR_SIZ", "R4"), ("DIE_HT", "R4"), ("DIE_WID", "R4"), ("WF_UNITS", "U1"), ("WF_FLAT", "C1"),
            ("CENTER_X", "I2"), ("CENTER_Y", "I2"), ("POS_X", "C1"), ("POS_Y", "C1")],
    "PIR": [("HEAD_NUM", "U1"), ("SITE_NUM", "U1")],
    "PRR": [("HEAD_NUM", "U1"), ("SITE_NUM", "U1"), ("PART_FLG", "B1"), ("NUM_TEST", "U2"), ("HARD_BIN", "U2"),
            ("SOFT_BIN", "U2"), ("X_COORD", "I2"), ("Y_COORD", "I2"), ("TEST_T", "U4"), ("PART_ID", "Cn"),
            ("PART_TXT", "Cn"), ("PART_FIX", "Bn")],
    "TSR": [("HEAD_NUM", "U1"), ("SITE_NUM", "U1"), ("TEST_TYP", "C1"), ("TEST_NUM", "U4"), ("EXEC_CNT", "U4"),
            ("FAIL_CNT", "U4"), ("ALRM_CNT", "U4"), ("TEST_NAM", "Cn"), ("SEQ_NAME", "Cn"), ("TEST_LBL", "Cn"),
            ("OPT_FLAG", "B1"), ("TEST_TIM", "R4"), ("TEST_MIN", "R4"), ("TEST_MAX", "R4"), ("TST_SUMS", "R4"),
            ("TST_SQRS", "R4")],
    "PTR": [("TEST_NUM", "U4"), ("HEAD_NUM", "U1"), ("SITE_NUM", "U1"), ("TEST_FLG", "B1"), ("PARM_FLG", "B1"),
            ("RESULT", "R4"), ("TEST_TXT", "Cn"), ("ALARM_ID", "Cn"), ("OPT_FLAG", "B1"), ("RES_SCAL", "I1"),
            ("LLM_SCAL", "I1"), ("HLM_SCAL", "I1"), ("LO_LIMIT", "R4"), ("HI_LIMIT", "R4"), ("UNITS", "Cn"),
            ("C_RESFMT", "Cn"), ("C_LLMFMT", "Cn"), ("C_HLMFMT", "Cn"), ("LO_SPEC", "R4"), ("HI_SPEC", "R4")],
    "MPR": [("TEST_NUM", "U4"), ("HEAD_NUM", "U1"), ("SITE_NUM", "U1"), ("TEST_FLG", "B1"), ("PARM_FLG", "B1"),
            ("RTN_ICNT", "U2"), ("RSLT_CNT", "U2"), ("RTN_STAT", "RTN_ICNT*N1"), ("RTN_RSLT", "RSLT_CNT*R4"),
            ("TEST_TXT", "Cn"), ("ALARM_ID", "Cn"), ("OPT_FLAG", "B1"), ("RES_SCAL", "I1"), ("LLM_SCAL", "I1"),
            ("HLM_SCAL", "I1"), ("LO_LIMIT", "R4"), ("HI_LIMIT", "R4"), ("START_IN", "R4"), ("INCR_IN", "R4"),
            ("RTN_INDX", "RTN_ICNT*U2"), ("UNITS", "Cn"), ("UNITS_IN", "Cn"), ("C_RESFMT", "Cn"),
            ("C_LLMFMT", "Cn"), ("C_HLMFMT", "Cn"), ("LO_SPEC", "R4"), ("HI_SPEC", "R4")],
    "FTR": [("TEST_NUM", "U4"), ("HEAD_NUM", "U1"), ("SITE_NUM", "U1"), ("TEST_FLG", "B1"), ("OPT_FLAG", "B1"),
            ("CYCL_CNT", "U4"), ("REL_VADR", "U4"), ("REPT_CNT", "U4"), ("NUM_FAIL", "U4"), ("XFAIL_AD", "I4"),
            ("YFAIL_AD", "I4"), ("VECT_OFF", "I2"), ("RTN_ICNT", "U2"), ("PGM_ICNT", "U2"),
            ("RTN_INDX", "RTN_ICNT*U2"), ("RTN_STAT", "RTN_ICNT*N1"), ("PGM_INDX", "PGM_ICNT*U2"),
            ("PGM_STAT", "PGM_ICNT*N1"), ("FAIL_PIN", "Dn"), ("VECT_NAM", "Cn"), ("TIME_SET", "Cn"),
            ("OP_CODE", "Cn"), ("TEST_TXT", "Cn"), ("ALARM_ID", "Cn"), ("PROG_TXT", "Cn"), ("RSLT_TXT", "Cn"),
            ("PATG_NUM", "U1"), ("SPIN_MAP", "Dn")],
    "BPS": [("SEQ_NAME", "Cn")],
    "EPS": [],
    "GDR": [("FLD_CNT", "U2"), ("GEN_DATA", "FLD_CNT*Vn")],
    "DTR": [("TEXT_DAT", "Cn")],
}

# Type codes of the generic data (Vn) values.
VN_TYPES = {0: "B0", 1: "U1", 2: "U2", 3: "U4", 4: "I1", 5: "I2", 6: "I4", 7: "R4", 8: "R8", 10: "Cn",
            11: "Bn", 12: "Dn", 13: "N1"}
