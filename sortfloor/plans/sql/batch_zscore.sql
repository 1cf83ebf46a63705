-- Failing-die measurements standardised by the batch's own mean and sample std.
WITH f AS (
SELECT lot, wafer, measstep AS insertion, x, y, site_no, sbin AS sbin_run1,
       coalesce(CASE WHEN regexp_full_match(idd_static, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(idd_static AS DOUBLE)) THEN TRY_CAST(idd_static AS DOUBLE) END, 0) AS idd_static,
       coalesce(CASE WHEN regexp_full_match(iddq_delta, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(iddq_delta AS DOUBLE)) THEN TRY_CAST(iddq_delta AS DOUBLE) END, 0) AS iddq_delta,
       coalesce(CASE WHEN regexp_full_match(idd_dyn, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(idd_dyn AS DOUBLE)) THEN TRY_CAST(idd_dyn AS DOUBLE) END, 0) AS idd_dyn,
       coalesce(CASE WHEN regexp_full_match(vth_n, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(vth_n AS DOUBLE)) THEN TRY_CAST(vth_n AS DOUBLE) END, 0) AS vth_n,
       coalesce(CASE WHEN regexp_full_match(vth_p, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(vth_p AS DOUBLE)) THEN TRY_CAST(vth_p AS DOUBLE) END, 0) AS vth_p,
       coalesce(CASE WHEN regexp_full_match(leak_io, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(leak_io AS DOUBLE)) THEN TRY_CAST(leak_io AS DOUBLE) END, 0) AS leak_io,
       coalesce(CASE WHEN regexp_full_match(leak_gate, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(leak_gate AS DOUBLE)) THEN TRY_CAST(leak_gate AS DOUBLE) END, 0) AS leak_gate,
       coalesce(CASE WHEN regexp_full_match(ro_freq, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(ro_freq AS DOUBLE)) THEN TRY_CAST(ro_freq AS DOUBLE) END, 0) AS ro_freq,
       coalesce(CASE WHEN regexp_full_match(ro_freq_hv, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(ro_freq_hv AS DOUBLE)) THEN TRY_CAST(ro_freq_hv AS DOUBLE) END, 0) AS ro_freq_hv,
       coalesce(CASE WHEN regexp_full_match(vmin, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(vmin AS DOUBLE)) THEN TRY_CAST(vmin AS DOUBLE) END, 0) AS vmin,
       coalesce(CASE WHEN regexp_full_match(vmax_fail, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(vmax_fail AS DOUBLE)) THEN TRY_CAST(vmax_fail AS DOUBLE) END, 0) AS vmax_fail,
       coalesce(CASE WHEN regexp_full_match(tdiode, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(tdiode AS DOUBLE)) THEN TRY_CAST(tdiode AS DOUBLE) END, 0) AS tdiode,
       coalesce(CASE WHEN regexp_full_match(vref_trim, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(vref_trim AS DOUBLE)) THEN TRY_CAST(vref_trim AS DOUBLE) END, 0) AS vref_trim,
       coalesce(CASE WHEN regexp_full_match(bg_trim, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(bg_trim AS DOUBLE)) THEN TRY_CAST(bg_trim AS DOUBLE) END, 0) AS bg_trim,
       coalesce(CASE WHEN regexp_full_match(osc_trim, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(osc_trim AS DOUBLE)) THEN TRY_CAST(osc_trim AS DOUBLE) END, 0) AS osc_trim,
       coalesce(CASE WHEN regexp_full_match(res_poly, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(res_poly AS DOUBLE)) THEN TRY_CAST(res_poly AS DOUBLE) END, 0) AS res_poly,
       coalesce(CASE WHEN regexp_full_match(res_metal, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(res_metal AS DOUBLE)) THEN TRY_CAST(res_metal AS DOUBLE) END, 0) AS res_metal,
       coalesce(CASE WHEN regexp_full_match(cap_mim, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(cap_mim AS DOUBLE)) THEN TRY_CAST(cap_mim AS DOUBLE) END, 0) AS cap_mim,
       coalesce(CASE WHEN regexp_full_match(ioh_drive, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(ioh_drive AS DOUBLE)) THEN TRY_CAST(ioh_drive AS DOUBLE) END, 0) AS ioh_drive,
       coalesce(CASE WHEN regexp_full_match(iol_drive, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(iol_drive AS DOUBLE)) THEN TRY_CAST(iol_drive AS DOUBLE) END, 0) AS iol_drive,
       coalesce(CASE WHEN regexp_full_match(pll_lock_us, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(pll_lock_us AS DOUBLE)) THEN TRY_CAST(pll_lock_us AS DOUBLE) END, 0) AS pll_lock_us,
       coalesce(CASE WHEN regexp_full_match(adc_inl, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(adc_inl AS DOUBLE)) THEN TRY_CAST(adc_inl AS DOUBLE) END, 0) AS adc_inl,
       coalesce(CASE WHEN regexp_full_match(adc_dnl, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(adc_dnl AS DOUBLE)) THEN TRY_CAST(adc_dnl AS DOUBLE) END, 0) AS adc_dnl,
       coalesce(CASE WHEN regexp_full_match(sram_vmin, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(sram_vmin AS DOUBLE)) THEN TRY_CAST(sram_vmin AS DOUBLE) END, 0) AS sram_vmin
FROM die_export WHERE sbin IS NOT NULL AND sbin <> 0
)
SELECT lot, wafer, insertion, x, y, site_no, sbin_run1,
       CASE WHEN coalesce(stddev_samp(idd_static) OVER (), 0) = 0 THEN 0 ELSE (idd_static - avg(idd_static) OVER ()) / stddev_samp(idd_static) OVER () END AS z_idd_static,
       CASE WHEN coalesce(stddev_samp(iddq_delta) OVER (), 0) = 0 THEN 0 ELSE (iddq_delta - avg(iddq_delta) OVER ()) / stddev_samp(iddq_delta) OVER () END AS z_iddq_delta,
       CASE WHEN coalesce(stddev_samp(idd_dyn) OVER (), 0) = 0 THEN 0 ELSE (idd_dyn - avg(idd_dyn) OVER ()) / stddev_samp(idd_dyn) OVER () END AS z_idd_dyn,
       CASE WHEN coalesce(stddev_samp(vth_n) OVER (), 0) = 0 THEN 0 ELSE (vth_n - avg(vth_n) OVER ()) / stddev_samp(vth_n) OVER () END AS z_vth_n,
       CASE WHEN coalesce(stddev_samp(vth_p) OVER (), 0) = 0 THEN 0 ELSE (vth_p - avg(vth_p) OVER ()) / stddev_samp(vth_p) OVER () END AS z_vth_p,
       CASE WHEN coalesce(stddev_samp(leak_io) OVER (), 0) = 0 THEN 0 ELSE (leak_io - avg(leak_io) OVER ()) / stddev_samp(leak_io) OVER () END AS z_leak_io,
       CASE WHEN coalesce(stddev_samp(leak_gate) OVER (), 0) = 0 THEN 0 ELSE (leak_gate - avg(leak_gate) OVER ()) / stddev_samp(leak_gate) OVER () END AS z_leak_gate,
       CASE WHEN coalesce(stddev_samp(ro_freq) OVER (), 0) = 0 THEN 0 ELSE (ro_freq - avg(ro_freq) OVER ()) / stddev_samp(ro_freq) OVER () END AS z_ro_freq,
       CASE WHEN coalesce(stddev_samp(ro_freq_hv) OVER (), 0) = 0 THEN 0 ELSE (ro_freq_hv - avg(ro_freq_hv) OVER ()) / stddev_samp(ro_freq_hv) OVER () END AS z_ro_freq_hv,
       CASE WHEN coalesce(stddev_samp(vmin) OVER (), 0) = 0 THEN 0 ELSE (vmin - avg(vmin) OVER ()) / stddev_samp(vmin) OVER () END AS z_vmin,
       CASE WHEN coalesce(stddev_samp(vmax_fail) OVER (), 0) = 0 THEN 0 ELSE (vmax_fail - avg(vmax_fail) OVER ()) / stddev_samp(vmax_fail) OVER () END AS z_vmax_fail,
       CASE WHEN coalesce(stddev_samp(tdiode) OVER (), 0) = 0 THEN 0 ELSE (tdiode - avg(tdiode) OVER ()) / stddev_samp(tdiode) OVER () END AS z_tdiode,
       CASE WHEN coalesce(stddev_samp(vref_trim) OVER (), 0) = 0 THEN 0 ELSE (vref_trim - avg(vref_trim) OVER ()) / stddev_samp(vref_trim) OVER () END AS z_vref_trim,
       CASE WHEN coalesce(stddev_samp(bg_trim) OVER (), 0) = 0 THEN 0 ELSE (bg_trim - avg(bg_trim) OVER ()) / stddev_samp(bg_trim) OVER () END AS z_bg_trim,
       CASE WHEN coalesce(stddev_samp(osc_trim) OVER (), 0) = 0 THEN 0 ELSE (osc_trim - avg(osc_trim) OVER ()) / stddev_samp(osc_trim) OVER () END AS z_osc_trim,
       CASE WHEN coalesce(stddev_samp(res_poly) OVER (), 0) = 0 THEN 0 ELSE (res_poly - avg(res_poly) OVER ()) / stddev_samp(res_poly) OVER () END AS z_res_poly,
       CASE WHEN coalesce(stddev_samp(res_metal) OVER (), 0) = 0 THEN 0 ELSE (res_metal - avg(res_metal) OVER ()) / stddev_samp(res_metal) OVER () END AS z_res_metal,
       CASE WHEN coalesce(stddev_samp(cap_mim) OVER (), 0) = 0 THEN 0 ELSE (cap_mim - avg(cap_mim) OVER ()) / stddev_samp(cap_mim) OVER () END AS z_cap_mim,
       CASE WHEN coalesce(stddev_samp(ioh_drive) OVER (), 0) = 0 THEN 0 ELSE (ioh_drive - avg(ioh_drive) OVER ()) / stddev_samp(ioh_drive) OVER () END AS z_ioh_drive,
       CASE WHEN coalesce(stddev_samp(iol_drive) OVER (), 0) = 0 THEN 0 ELSE (iol_drive - avg(iol_drive) OVER ()) / stddev_samp(iol_drive) OVER () END AS z_iol_drive,
       CASE WHEN coalesce(stddev_samp(pll_lock_us) OVER (), 0) = 0 THEN 0 ELSE (pll_lock_us - avg(pll_lock_us) OVER ()) / stddev_samp(pll_lock_us) OVER () END AS z_pll_lock_us,
       CASE WHEN coalesce(stddev_samp(adc_inl) OVER (), 0) = 0 THEN 0 ELSE (adc_inl - avg(adc_inl) OVER ()) / stddev_samp(adc_inl) OVER () END AS z_adc_inl,
       CASE WHEN coalesce(stddev_samp(adc_dnl) OVER (), 0) = 0 THEN 0 ELSE (adc_dnl - avg(adc_dnl) OVER ()) / stddev_samp(adc_dnl) OVER () END AS z_adc_dnl,
       CASE WHEN coalesce(stddev_samp(sram_vmin) OVER (), 0) = 0 THEN 0 ELSE (sram_vmin - avg(sram_vmin) OVER ()) / stddev_samp(sram_vmin) OVER () END AS z_sram_vmin
FROM f
