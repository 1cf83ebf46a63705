-- Typed die records: product code, insertion, test mode, parsed times, numeric measurements.
WITH e AS (
  SELECT *, substring(producttype, 1, 11) AS product_type,
         measstep || submeasstep || CASE meascategory WHEN 'PRODUCTIVE' THEN 'P' WHEN 'ENGINEERING' THEN 'E'
                                      WHEN 'ANALYSIS' THEN 'X' ELSE meascategory END AS test_mode,
         CASE WHEN regexp_full_match(begintimestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(begintimestamp, '%Y-%m-%d %H:%M:%S') END AS b,
         CASE WHEN regexp_full_match(endtimestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(endtimestamp, '%Y-%m-%d %H:%M:%S') END AS en
  FROM die_export
)
SELECT lot, wafer, product_type, measstep AS insertion, test_mode, testprgname, testprgrev,
       CAST(b AS TIMESTAMP) AS begin_ts, CAST(en AS TIMESTAMP) AS end_ts, site_no, sbin, hbin, x, y,
       CASE WHEN regexp_full_match(idd_static, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(idd_static AS DOUBLE) END AS idd_static,
       CASE WHEN regexp_full_match(iddq_delta, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(iddq_delta AS DOUBLE) END AS iddq_delta,
       CASE WHEN regexp_full_match(idd_dyn, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(idd_dyn AS DOUBLE) END AS idd_dyn,
       CASE WHEN regexp_full_match(vth_n, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(vth_n AS DOUBLE) END AS vth_n,
       CASE WHEN regexp_full_match(vth_p, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(vth_p AS DOUBLE) END AS vth_p,
       CASE WHEN regexp_full_match(leak_io, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(leak_io AS DOUBLE) END AS leak_io,
       CASE WHEN regexp_full_match(leak_gate, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(leak_gate AS DOUBLE) END AS leak_gate,
       CASE WHEN regexp_full_match(ro_freq, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(ro_freq AS DOUBLE) END AS ro_freq,
       CASE WHEN regexp_full_match(ro_freq_hv, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(ro_freq_hv AS DOUBLE) END AS ro_freq_hv,
       CASE WHEN regexp_full_match(vmin, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(vmin AS DOUBLE) END AS vmin,
       CASE WHEN regexp_full_match(vmax_fail, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(vmax_fail AS DOUBLE) END AS vmax_fail,
       CASE WHEN regexp_full_match(tdiode, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(tdiode AS DOUBLE) END AS tdiode,
       CASE WHEN regexp_full_match(vref_trim, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(vref_trim AS DOUBLE) END AS vref_trim,
       CASE WHEN regexp_full_match(bg_trim, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(bg_trim AS DOUBLE) END AS bg_trim,
       CASE WHEN regexp_full_match(osc_trim, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(osc_trim AS DOUBLE) END AS osc_trim,
       CASE WHEN regexp_full_match(res_poly, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(res_poly AS DOUBLE) END AS res_poly,
       CASE WHEN regexp_full_match(res_metal, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(res_metal AS DOUBLE) END AS res_metal,
       CASE WHEN regexp_full_match(cap_mim, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(cap_mim AS DOUBLE) END AS cap_mim,
       CASE WHEN regexp_full_match(ioh_drive, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(ioh_drive AS DOUBLE) END AS ioh_drive,
       CASE WHEN regexp_full_match(iol_drive, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(iol_drive AS DOUBLE) END AS iol_drive,
       CASE WHEN regexp_full_match(pll_lock_us, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(pll_lock_us AS DOUBLE) END AS pll_lock_us,
       CASE WHEN regexp_full_match(adc_inl, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(adc_inl AS DOUBLE) END AS adc_inl,
       CASE WHEN regexp_full_match(adc_dnl, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(adc_dnl AS DOUBLE) END AS adc_dnl,
       CASE WHEN regexp_full_match(sram_vmin, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(sram_vmin AS DOUBLE) END AS sram_vmin
FROM e
